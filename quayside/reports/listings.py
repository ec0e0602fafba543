"""Vehicle listing reports. Numeric fields are parsed regardless of their source numeric type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.json_values import (
    with_pushdown_barrier,
    json_integer,
    json_length,
    json_list,
    json_number,
    json_string,
)
from quayside.functions.times import to_instant
from quayside.operators.graph import connected_components
from quayside.operators.keyed import join_lookup, first_by_key
from quayside.operators.ordered import (
    SkewAwareWindow,
    first_before,
    median_by_key,
    lag_value,
)
from quayside.runtime import materialize
from quayside.sources import listings

_MODEL_KEY = ("make", "model")


def asking_price() -> Column:
    """Return the listing price if it is a positive number, otherwise null."""
    return F.nullif(
        F.greatest(json_number(F.col("listing"), "$.price"), F.lit(0.0)), F.lit(0.0)
    )


def find_price_changes(payloads: DataFrame) -> DataFrame:
    """Return each listing's price changes, sequenced by ``updated_at`` to handle late-arriving records."""
    changed_at = to_instant(json_string(F.col("listing"), "$.updated_at"))
    prices = (
        with_pushdown_barrier(
            listings.filter_with_listing_id(payloads),
            changed_at=changed_at,
            price=asking_price(),
        )
        .dropna(subset=["changed_at", "price"])
        .groupBy("listing_id", "changed_at")
        .agg(F.max_by("price", "record_id").alias("new_price"))
    )
    listing_window = SkewAwareWindow(prices, ["listing_id"], ["changed_at"])
    changes = listing_window.along(
        listing_window.rows, old_price=lag_value(F.col("new_price"))
    ).filter("old_price <> new_price")
    return listing_window.numbered(
        changes, "change_no", first_price=first_before(F.col("old_price"))
    ).selectExpr(
        "listing_id",
        "changed_at",
        "old_price",
        "new_price",
        "new_price / coalesce(first_price, old_price) AS ratio_to_first",
        "change_no",
    )


def summarize_market(payloads: DataFrame) -> DataFrame:
    """Aggregate active listings by make and model: sellers, median price, rating, images and most common feature."""
    listing = F.col("listing")
    features = F.transform(
        json_list(listing, "$.catalog_features"),
        lambda feature: json_string(feature, "$.const_key"),
    )
    versions = listings.filter_with_listing_id(payloads).select(
        "listing_id",
        "record_id",
        json_string(listing, "$.status").alias("status"),
        json_string(listing, "$.make.const_key").alias("make"),
        json_string(listing, "$.model.const_key").alias("model"),
        json_string(listing, "$.seller.id").alias("seller"),
        json_number(listing, "$.seller.rating_average").alias("rating"),
        json_length(listing, "$.images").alias("n_images"),
        asking_price().alias("price"),
        F.array_distinct(features).alias("features"),
    )
    active_listings = materialize(
        listings.get_latest_records(versions)
        .filter("status = 'active'")
        .dropna(subset=_MODEL_KEY)
    )
    totals = active_listings.groupBy(*_MODEL_KEY).agg(
        F.count("*").alias("n_listings"),
        F.count_distinct("seller").alias("n_sellers"),
        F.avg("rating").alias("mean_rating"),
        F.sum("n_images").alias("n_images"),
    )
    feature_counts = (
        active_listings.select(*_MODEL_KEY, F.explode("features").alias("top_feature"))
        .dropna()
        .groupBy(*_MODEL_KEY, "top_feature")
        .count()
    )
    return (
        totals.join(
            median_by_key(active_listings, _MODEL_KEY, "price", "median_price"),
            list(_MODEL_KEY),
            "left",
        )
        .join(
            first_by_key(feature_counts, _MODEL_KEY, [F.desc("count"), "top_feature"]),
            list(_MODEL_KEY),
            "left",
        )
        .select(
            *_MODEL_KEY,
            "n_listings",
            "n_sellers",
            "median_price",
            "mean_rating",
            "n_images",
            "top_feature",
        )
    )


def group_duplicate_vehicles(payloads: DataFrame) -> DataFrame:
    """Group listings of the same vehicle, linked directly or transitively by a shared VIN or image ID."""
    listing = F.col("listing")
    vin = F.nullif(
        F.regexp_extract(
            json_string(listing, "$.vin"), r"\A *([A-Za-z0-9]{17}) *\z", 1
        ),
        F.lit(""),
    )
    image_ids = F.transform(
        json_list(listing, "$.images"),
        lambda image: json_integer(image, "$.id").cast("string"),
    )
    tokens = F.array_append(
        F.coalesce(image_ids, F.array()), F.concat(F.lit("vin:"), F.upper(vin))
    )
    listing_tokens = materialize(
        listings.filter_with_listing_id(payloads).select(
            F.col("listing_id").alias("node"), tokens.alias("tokens")
        )
    )
    non_root_nodes = connected_components(
        listing_tokens.select("node", F.explode("tokens").alias("token")).dropna()
    )
    non_root_counts = non_root_nodes.groupBy(F.col("root").alias("group_id")).count()
    members = (
        listing_tokens.select("node")
        .distinct()
        .join(non_root_nodes, "node", "left")
        .selectExpr("node AS listing_id", "coalesce(root, node) AS group_id")
    )
    return join_lookup(members, non_root_counts, ["group_id"], "left").selectExpr(
        *members.columns, "zeroifnull(count) + 1 AS group_size"
    )
