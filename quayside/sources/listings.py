"""Vehicle listings as JSON with schema drift. Rows have ``record_id``, ``load_id``, ``fetched_at`` and ``payload``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.json_rows import TOO_DEEP
from quayside.functions.json_values import (
    with_pushdown_barrier,
    is_object,
    json_string,
    with_parsed_json,
)
from quayside.operators.documents import explode_documents
from quayside.operators.keyed import latest_by_key

TABLE = "listings"


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each payload once, adding ``listing``, ``listing_id`` and a rejection ``reason`` if it cannot be merged."""
    listing = F.col("listing")
    reason = (
        F.when(is_object(listing), "no_key")
        .when(F.col("too_deep"), TOO_DEEP)
        .otherwise("unreadable")
    )
    keyed_df = with_pushdown_barrier(
        with_parsed_json(payloads, "payload", "listing"),
        listing_id=json_string(listing, "$.id"),
    )
    return keyed_df.withColumn(
        "reason", F.when(F.col("listing_id").isNull(), reason)
    ).drop("too_deep")


def records(payloads: DataFrame) -> DataFrame:
    """Parse payloads into ``listing``, keeping only JSON objects."""
    return (
        with_parsed_json(payloads, "payload", "listing")
        .filter(is_object(F.col("listing")))
        .drop("too_deep")
    )


def filter_with_listing_id(payloads: DataFrame) -> DataFrame:
    """Return the records that have a string ID, extracted as ``listing_id``."""
    return validate_payloads(payloads).filter("listing_id IS NOT NULL").drop("reason")


def get_latest_records(versions: DataFrame) -> DataFrame:
    """Return the last record received for each listing. Select only the required fields first to reduce shuffle size."""
    return latest_by_key(versions, ["listing_id"], ["record_id"])


def rows(payloads: DataFrame) -> DataFrame:
    """Flatten each payload into normalized rows."""
    return explode_documents(payloads, "payload", TABLE)


def shapes(payloads: DataFrame) -> DataFrame:
    """Flatten each payload into normalized rows without values, which is sufficient for schema analysis."""
    return explode_documents(payloads, "payload", TABLE, values=False)
