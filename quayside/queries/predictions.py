"""Queries that train models on historical data and apply them to newer data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.json_values import json_string
from quayside.functions.times import to_instant
from quayside.models import anomalies, interest
from quayside.models.issue_kinds import KindClassifier, extract_issue_features
from quayside.models.prices import PriceModel, extract_listing_features
from quayside.queries.workspace import InputTables, before
from quayside.runtime import materialize
from quayside.sources import issues, listings, trends

NEW_LISTINGS_START_DATE = "2026-05-01"
NEW_ISSUES_START_DATE = "2026-05-15"


def listing_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the price of each new listing with a model trained on earlier listings."""
    features = materialize(
        extract_listing_features(InputTables(spark, data_dir).payloads())
    )
    is_train = before("first_seen", NEW_LISTINGS_START_DATE)
    model = PriceModel.fit(features.filter(is_train))
    return model.predict(features.filter(~is_train)).select(
        "listing_id", "price", "predicted_price"
    )


def issue_kind_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the kind of each new or unlabelled issue with a text classifier trained on earlier labelled issues."""
    features = materialize(
        extract_issue_features(InputTables(spark, data_dir).deliveries())
    )
    is_train = before("updated_at", NEW_ISSUES_START_DATE) & F.col("kind").isNotNull()
    return (
        KindClassifier.fit(features.filter(is_train))
        .predict(features.filter(~is_train))
        .select("id", "kind", "predicted_kind")
    )


def trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a forecast of each search term's last complete week, returning predicted and actual values."""
    return interest.backtest(
        trends.readings(*InputTables(spark, data_dir).recorded("trends"))
    )


def load_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each load's volume, null rates and duration against the baseline for its source."""
    inputs = InputTables(spark, data_dir)
    listing_cursor = to_instant(json_string(F.col("listing"), "$.updated_at"))
    sources = {
        "issues": issues.with_cursor(inputs.deliveries()).withColumnsRenamed(
            {"id": "key", "updated_at": "cursor"}
        ),
        "listings": listings.validate_payloads(inputs.payloads()).withColumns(
            {"key": F.col("listing_id"), "cursor": listing_cursor}
        ),
    }
    return anomalies.flag_anomalies(
        anomalies.compute_load_metrics(inputs.table("load_log"), sources)
    )
