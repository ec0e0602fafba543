"""Predict asking prices with a fixed effect per make and model, and shared coefficients for age, mileage and power."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.json_values import json_number, json_string
from quayside.operators.keyed import join_lookup
from quayside.reports.listings import asking_price
from quayside.runtime import materialize
from quayside.sources import listings

# Fallback order, from most specific to global. A listing uses the first of its groups that was seen in training.
_GROUPING_LEVELS = (("make", "model"), ("make",), ())

# Clip the regression effect so that, for any input, a prediction stays within a factor of e^3 of its group's baseline.
_MAX_EFFECT = 3.0

# A mileage or power that is negative or above this is a data entry error and is set to null. The listing is kept.
MAX_PLAUSIBLE_VALUE = 1e7


def extract_listing_features(payloads_df: DataFrame) -> DataFrame:
    """Return one row per listing with its ``first_seen`` time and the price and features of its latest record."""
    listing = F.col("listing")
    registration_date = json_string(listing, "$.registration_date")
    year = F.regexp_extract(registration_date, r"\A((?:19|20)\d\d)", 1).try_cast(
        "double"
    )
    month = F.regexp_extract(registration_date, r"\A\d{4}-(0[1-9]|1[0-2])", 1).try_cast(
        "double"
    )

    def parse_measurement(path: str) -> Column:
        number = F.coalesce(
            json_number(listing, path), json_string(listing, path).try_cast("double")
        )
        return F.when(number.between(0, MAX_PLAUSIBLE_VALUE), number)

    features = F.struct(
        asking_price().alias("price"),
        json_string(listing, "$.make.const_key").alias("make"),
        json_string(listing, "$.model.const_key").alias("model"),
        (year + F.coalesce(month, F.lit(6.5)) / 12).alias("registered"),
        parse_measurement("$.mileage").alias("mileage"),
        parse_measurement("$.power").alias("power"),
    )
    return (
        listings.filter_with_listing_id(payloads_df)
        .select("listing_id", "record_id", "fetched_at", features.alias("features"))
        .groupBy("listing_id")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max_by("features", "record_id").alias("features"),
        )
        .select("listing_id", "first_seen", "features.*")
    )


def _feature_columns() -> list[Column]:
    return [F.col("registered"), F.col("mileage") / 100_000, F.log1p("power")]


def _center_by_group(df: DataFrame, group_means_df: DataFrame) -> DataFrame:
    """Add the group's mean log price as ``level``, and the inputs centered on their group means as ``features``."""
    for depth, key in enumerate(_GROUPING_LEVELS):
        means = group_means_df.filter(F.col("n_keys") == len(key)).select(
            *key, F.col("means").alias(f"_means{depth}")
        )
        df = (
            join_lookup(df, means, key, "left")
            if key
            else df.withColumn(f"_means{depth}", means.scalar())
        )
    means = F.coalesce(*(f"_means{depth}" for depth in range(len(_GROUPING_LEVELS))))
    centered_features = [
        F.zeroifnull(value - means[index])
        for index, value in enumerate(_feature_columns(), start=1)
    ]
    return df.withColumns(
        {"level": means[0], "features": array_to_vector(F.array(*centered_features))}
    )


@dataclass(frozen=True)
class PriceModel:
    """Group means and a shared linear regression. The means stay in a DataFrame as makes and models are unbounded."""

    groups: DataFrame
    slopes: LinearRegressionModel | None

    @classmethod
    def fit(cls, features_df: DataFrame) -> PriceModel:
        """Train on the rows from ``extract_listing_features`` that have a price."""
        priced_df = features_df.filter(F.col("price") < float("inf"))
        means = F.array(
            *(F.avg(value) for value in [F.log("price"), *_feature_columns()])
        )
        n_keys = len(_GROUPING_LEVELS[0]) - F.bit_count(F.grouping_id())
        group_means_df = materialize(
            priced_df.rollup(*_GROUPING_LEVELS[0]).agg(
                means.alias("means"), n_keys.alias("n_keys")
            )
        )
        if group_means_df.isEmpty():
            return cls(group_means_df, None)
        training_df = _center_by_group(priced_df, group_means_df).select(
            "features", (F.log("price") - F.col("level")).alias("label")
        )
        return cls(
            group_means_df,
            LinearRegression(solver="normal", regParam=1e-4).fit(
                materialize(training_df)
            ),
        )

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Add ``predicted_price``, which is null only if there was no training data."""
        if self.slopes is None:
            return features_df.withColumn("predicted_price", F.lit(None).cast("double"))
        effect = F.least(
            F.greatest("prediction", F.lit(-_MAX_EFFECT)), F.lit(_MAX_EFFECT)
        )
        scored_df = self.slopes.transform(_center_by_group(features_df, self.groups))
        return scored_df.select(
            *features_df.columns,
            F.exp(F.col("level") + effect).alias("predicted_price"),
        )
