"""The queries restated in DuckDB SQL, so that the tests can compare two independent answers.

``sql/<name>.sql`` states what the query ``name`` returns. It may use the views in ``sql/views`` and the
shorthands below.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"

_SQL_MACROS = {
    "instant": (
        r"CASE WHEN regexp_full_match({0}, '\d{{4}}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d"
        r"(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)?')"
        r" THEN try_cast({0} || if(regexp_matches({0}, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ) END"
    ),
    "utc_day": "timezone('UTC', {0})::DATE",
    "option_number": r"CASE WHEN regexp_full_match({0}, ' *-?\d{{1,9}} *') THEN try_cast({0} AS BIGINT) END",
    "json_object_in": "CASE WHEN json_type(try_cast({0} AS JSON)) = 'OBJECT' THEN try_cast({0} AS JSON) END",
    "json_text": "CASE WHEN json_type({0}, {1}) = 'VARCHAR' THEN json_extract_string({0}, {1}) END",
    "json_integer": (
        "CASE WHEN json_type({0}, {1}) IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract({0}, {1}) AS BIGINT) END"
    ),
    "json_number": (
        "CASE WHEN json_type({0}, {1}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract({0}, {1})::DOUBLE END"
    ),
    "json_list": "json_extract({0}, {1} || '[*]')",
}


def _find_referenced_views(statement: str, found: dict[str, str]) -> dict[str, str]:
    for path in sorted((_SQL_DIR / "views").glob("*.sql")):
        if path.stem not in found and re.search(rf"\b{path.stem}\b", statement):
            body = path.read_text()
            _find_referenced_views(body, found)
            found[path.stem] = body
    return found


def build_standalone_sql(statement: str) -> str:
    """Make a statement stand alone, by putting the views it uses in front and writing out the shorthands."""
    views = ",\n".join(
        f"{name} AS (\n{body})"
        for name, body in _find_referenced_views(statement, {}).items()
    )
    whole = f"WITH {views}\nSELECT * FROM (\n{statement})" if views else statement
    call = rf"\b({'|'.join(_SQL_MACROS)})\(([^()]*)\)"
    return re.sub(
        call,
        lambda match: f"({_SQL_MACROS[match[1]].format(*match[2].split(', '))})",
        whole,
    )


def list_query_names() -> list[str]:
    """The queries that have a statement."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def get_query_sql(name: str) -> str:
    """The standalone SQL of a query, over the input tables registered as views."""
    return build_standalone_sql((_SQL_DIR / f"{name}.sql").read_text())
