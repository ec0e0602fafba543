"""String helpers for numeric parsing, composite keys and file path escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's default JSON format truncates timestamps to milliseconds and uses the session time zone.
LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# By default, Spark silently reads malformed JSON records, and records with very long values, as nulls.
UNLIMITED_JSON_OPTIONS = {"maxStringLen": str(2**31 - 1), "maxNumLen": str(2**31 - 1)}
FAILFAST_JSON_OPTIONS = {"mode": "FAILFAST", **UNLIMITED_JSON_OPTIONS}


def numeric_option(text: Column) -> Column:
    """Parse a run option as an integer (optional minus, 1 to 9 digits, optional space padding), or return null."""
    return F.when(text.rlike(r"\A *-?\d{1,9} *\z"), F.trim(text)).cast("bigint")


def numeric_value(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double, or return null."""
    number = F.when(text.rlike(r"\A-?\d+(\.\d+)?([eE][+-]?\d+)?\z"), text).cast(
        "double"
    )
    return F.when(F.abs(number) < float("inf"), number)


def composite_key(*parts: Column) -> Column:
    """Concatenate values with ``_``. Nulls are rendered as ``None`` so that the other parts keep their positions."""
    return F.concat_ws(
        "_", *(F.coalesce(part.cast("string"), F.lit("None")) for part in parts)
    )


def hash_id(*values: Column) -> Column:
    """Return a deterministic, order-sensitive 32-character hash of the values. Null is distinct from every value."""
    fields = (value.alias(str(index)) for index, value in enumerate(values))
    return F.md5(F.to_json(F.struct(*fields), LOSSLESS_JSON_OPTIONS))


def escape_path(path: Column) -> Column:
    """Percent-encode what Hadoop would hide or reject in a relative path: colons, and leading dots and underscores."""
    for pattern, replacement in (
        ("%", "%25"),
        (":", "%3A"),
        (r"(?<![^/])_", "%5F"),
        (r"(?<![^/])\.", "%2E"),
    ):
        path = F.regexp_replace(path, pattern, replacement)
    return path


def unescape_path(path: Column) -> Column:
    """Decode a percent-encoded path. Unlike in a query string, ``+`` is treated as a literal."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
