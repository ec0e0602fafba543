"""Strictly typed access to JSON fields in Spark variants.

Spark's casts would coerce ``4.5`` to 4 and ``"4"`` to a number. These functions return null on a type mismatch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.arrow_batches import limit_arrow_batch_size
from quayside.functions.json_rows import TOO_DEEP, truncate_json
from quayside.functions.text import UNLIMITED_JSON_OPTIONS

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **UNLIMITED_JSON_OPTIONS,
}


def parse_json(text: Column) -> Column:
    """Parse a JSON string into a variant. Return null if it is truncated, empty or has trailing content.

    Spark's parser stops after the first value, so the text is wrapped in an array with a sentinel that must come next.
    ``try_parse_json`` also rejects very long strings and numbers, so rejected input is reparsed without those limits.
    """
    wrapped = F.concat(F.lit("["), text.cast("string"), F.lit(',{"_ing_end":0}]'))
    parsed = F.coalesce(
        F.try_parse_json(wrapped), F.from_json(wrapped, "variant", _STRICT_JSON_OPTIONS)
    )
    validated = F.transform(
        F.array(parsed),
        lambda pair: F.when(
            get_json_field(pair, "$[1]._ing_end").isNotNull(),
            get_json_field(pair, "$[0]"),
        ),
    )
    return validated[0]


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier, so that filtering does not recompute them.

    Spark pushes a filter below a projection by duplicating the projected expression, but not below a generator.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )


def with_parsed_json(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse ``input_col`` into the variant ``output_col`` and add a ``too_deep`` flag for JSON no parser can handle.

    Only text that Spark's parser rejects is sent to Python. If it is valid JSON, the variant holds a truncated copy.
    """
    parsed_df = with_pushdown_barrier(
        limit_arrow_batch_size(df), _whole=parse_json(F.col(input_col))
    )
    truncated = parse_json(
        truncate_json(F.when(F.col("_whole").isNull(), F.col(input_col)))
    )
    too_deep = json_string(truncated).eqNullSafe(TOO_DEEP)
    return with_pushdown_barrier(
        parsed_df, **{output_col: F.coalesce("_whole", truncated)}, too_deep=too_deep
    ).drop("_whole")


def get_json_field(value: Column, path: str) -> Column:
    """Return the variant at ``path``, or SQL null if it is missing."""
    return value if path == "$" else F.try_variant_get(value, path, "variant")


def json_object_to_map(value: Column) -> Column:
    """Convert a JSON object to a map of variants. Return null for any other type."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def is_object(value: Column) -> Column:
    """Return whether a variant is a JSON object."""
    return json_object_to_map(value).isNotNull()


def json_list(value: Column, path: str = "$") -> Column:
    """Return the JSON array at ``path`` as an array of variants, or null for any other type."""
    return F.try_variant_get(value, path, "array<variant>")


def json_length(value: Column, path: str = "$") -> Column:
    """Return the length of the JSON array at ``path``, or 0 for any other type."""
    return array_size_or_zero(json_list(value, path))


def array_size_or_zero(items: Column) -> Column:
    """Return the size of an array, treating null as empty."""
    return F.coalesce(F.array_size(items), F.lit(0)).cast("bigint")


def json_string(value: Column, path: str = "$") -> Column:
    """Return the string at ``path``."""
    field = get_json_field(value, path)
    return F.when(F.schema_of_variant(field) == "STRING", field.try_cast("string"))


def json_integer(value: Column, path: str = "$") -> Column:
    """Return the 64-bit integer at ``path`` if it is written without a fraction or an exponent."""
    field = get_json_field(value, path)
    return F.when(F.schema_of_variant(field) == "BIGINT", field.try_cast("bigint"))


def json_number(value: Column, path: str = "$") -> Column:
    """Return any numeric value at ``path`` as a double."""
    field = get_json_field(value, path)
    return F.when(
        F.schema_of_variant(field).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        field.try_cast("double"),
    )


def json_double(value: Column, path: str = "$") -> Column:
    """Return the number at ``path`` if it is written with a fraction or an exponent."""
    is_integer = F.schema_of_variant(get_json_field(value, path)).rlike(
        r"^(BIGINT|DECIMAL\((19|[23]\d),0\))"
    )
    return F.when(~is_integer, json_number(value, path))


def set_json_field(text: Column, parsed: Column, name: str, value: Column) -> Column:
    """Set the field ``name`` in the JSON object string ``text``. ``parsed`` is the same object as a variant.

    The object is only reserialized if it is empty or already has the field; otherwise the field is prepended.
    """
    field_json = F.to_json(F.struct(value.alias(name)))
    other_fields = F.map_filter(json_object_to_map(parsed), lambda key, _: key != name)
    reserialized = F.to_json(
        F.map_concat(other_fields, json_object_to_map(F.parse_json(field_json)))
    )
    prepended = F.concat(
        F.left(field_json, F.length(field_json) - 1),
        F.lit(","),
        F.substr(text, F.instr(text, "{") + 1),
    )
    return F.when(
        get_json_field(parsed, f"$.{name}").isNull() & text.contains('"'), prepended
    ).otherwise(reserialized)
