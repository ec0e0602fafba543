"""Flatten arbitrarily nested JSON documents into rows.

This is the only normalization step that needs a UDF: Spark expressions cannot recurse, and variants do not
preserve the original number formatting. Profiling, typing, linking and loading the rows are done natively in Spark.
"""

import json
import math
from collections.abc import Callable, Collection, Iterator
from functools import cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from quayside.columns import SOURCE_PREFIX
from quayside.functions.arrow_batches import convert_in_slices
from quayside.functions.names import SEPARATOR, normal_name
from quayside.functions.times import is_iso_timestamp

# A cell label is the column name plus one of these type suffixes. Integers that overflow 64 bits are stored
# as text, with their own suffix to distinguish them from JSON strings.
NULL = ":"
BOOL = ":bool"
BIGINT = ":bigint"
DOUBLE = ":double"
TIMESTAMP = ":timestamp"
TEXT = ":text"
DIGITS_LABEL_SUFFIX = ":text:digits"

# Sentinel for JSON that is too deeply nested even for Python, and the truncation limits for all other JSON.
TOO_DEEP = "too_deep"
_OUTLINE_DEPTH, _OUTLINE_KEY_LENGTH = 64, 10_000

_ROWS_TYPE = pa.list_(
    pa.struct(
        {
            "table_name": pa.string(),
            "parent_table": pa.string(),
            "index_path": pa.list_(pa.int32()),
            "shape": pa.string(),
            "cells": pa.map_(pa.string(), pa.string()),
        }
    )
)


class _FloatLiteral(str):
    """The original text of a JSON number that has a fraction or an exponent."""


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _rows(
    document: dict,
    root_table: str,
    outer_name_fn: Callable[[str], str],
    inner_name_fn: Callable[[str], str],
    detect_timestamps: bool,
) -> Iterator[tuple]:
    """Yield ``(table, parent table, index path, cells)`` for the document and for each nested list element."""
    queue = [(root_table, None, (), document)]
    for table, parent, path, element in queue:
        if type(element) is not dict:
            element = {"list" if type(element) is list else "value": element}
        cells = {}
        child_lists = {}
        objects = [("", element)]
        for prefix, fields in objects:
            normalize_key = inner_name_fn if prefix else outer_name_fn
            for key, value in fields.items():
                name = prefix + normalize_key(key)
                value_type = type(value)
                if value_type is str:
                    is_timestamp = (
                        detect_timestamps
                        and value[13:14] == ":"
                        and is_iso_timestamp(value)
                    )
                    cells[name + (TIMESTAMP if is_timestamp else TEXT)] = value
                elif value_type is int:
                    cells[
                        name
                        + (BIGINT if -(2**63) <= value < 2**63 else DIGITS_LABEL_SUFFIX)
                    ] = str(value)
                elif value_type is dict:
                    objects.append((name + SEPARATOR, value))
                elif value_type is list:
                    child_lists.setdefault(table + SEPARATOR + name, []).extend(value)
                elif value_type is bool:
                    cells[name + BOOL] = "true" if value else "false"
                else:
                    cells[name + (NULL if value is None else DOUBLE)] = value
        for child_table, items in child_lists.items():
            queue.extend(
                [
                    (child_table, table, (*path, index), item)
                    for index, item in enumerate(items)
                ]
            )
        yield table, parent, path, cells


def _to_arrow(documents: list[list[tuple]]) -> pa.Array:
    """Convert each document's rows to Arrow. Lone surrogates are invalid UTF-8 and become ``?``, as in Spark's parser."""
    try:
        return pa.array(documents, _ROWS_TYPE)
    except UnicodeEncodeError:
        for *_, cells in chain.from_iterable(documents):
            cells.update(
                {
                    label: text.encode(errors="replace").decode()
                    for label, text in cells.items()
                    if text
                }
            )
        return pa.array(documents, _ROWS_TYPE)


def flatten_json(
    text: Column,
    table: str,
    *,
    values: bool = True,
    detect_timestamps: bool = True,
    skip: Collection[str] = (),
    skip_prefixes: tuple[str, ...] = (),
    reserved_prefixes: tuple[str, ...] = (),
    strict: bool = False,
) -> Column:
    """Flatten a JSON object into an array of rows: one for ``table`` and one per list element, at any depth.

    Nested objects are flattened into the enclosing row. Each row's ``cells`` map labels such as ``seller__id:text``
    to string values, and its ``shape`` is the comma-separated list of those labels. Schema inference only needs
    the shape, so it can set ``values`` to false to omit the cells.

    Top-level fields are dropped if their normalized name is in ``skip`` or starts with one of ``skip_prefixes``.
    List element fields that start with one of ``reserved_prefixes`` are prefixed with ``SOURCE_PREFIX``.
    Input that is not a JSON object produces no rows, or fails the job if ``strict`` is set.
    """

    def flatten_batch(texts: pa.Array) -> pa.Array:
        decode = json.JSONDecoder(
            parse_float=_FloatLiteral, parse_constant=_reject_constant
        ).decode
        normalize_key = cache(normal_name)
        outer_name_fn = cache(
            lambda key: SOURCE_PREFIX * normalize_key(key).startswith(reserved_prefixes)
            + normalize_key(key)
        )
        is_included = cache(
            lambda key: normalize_key(key) not in skip
            and not normalize_key(key).startswith(skip_prefixes)
        )

        def flatten_document(payload: str | None) -> list[tuple]:
            try:
                document = {
                    key: value
                    for key, value in decode(payload or "").items()
                    if is_included(key)
                }
            except (ValueError, AttributeError, RecursionError) as error:
                if strict:
                    raise ValueError(
                        f"a record for table {table} is not a JSON object"
                    ) from error
                return []
            return [
                (name, parent, path, ",".join(cells), cells if values else None)
                for name, parent, path, cells in _rows(
                    document, table, outer_name_fn, normalize_key, detect_timestamps
                )
            ]

        return convert_in_slices(
            texts,
            lambda chunk: _to_arrow([flatten_document(payload) for payload in chunk]),
        )

    return F.arrow_udf(flatten_batch, from_arrow_type(_ROWS_TYPE))(text)


def truncate_json(text: Column) -> Column:
    """Remove the deep nesting and long keys that Spark's JSON parser rejects. Return null for invalid JSON."""

    def prune(value: object, max_depth: int) -> object:
        if isinstance(value, dict):
            entries = value.items() if max_depth else ()
            return {
                key: prune(item, max_depth - 1)
                for key, item in entries
                if len(key) <= _OUTLINE_KEY_LENGTH
            }
        if isinstance(value, list):
            return [prune(item, max_depth - 1) for item in value] if max_depth else []
        return None if isinstance(value, float) and math.isinf(value) else value

    def truncate_document(payload: str) -> str | None:
        try:
            return json.dumps(
                prune(
                    json.loads(payload, parse_constant=_reject_constant), _OUTLINE_DEPTH
                )
            )
        except RecursionError:
            return json.dumps(TOO_DEEP)
        except ValueError:
            return None

    def truncate_batch(texts: pa.Array) -> pa.Array:
        return convert_in_slices(
            texts,
            lambda chunk: pa.array(
                [doc and truncate_document(doc) for doc in chunk], pa.string()
            ),
        )

    return F.arrow_udf(truncate_batch, "string")(text)
