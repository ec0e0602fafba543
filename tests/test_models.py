"""Model tests on synthetic data with known ground truth. Trained models are evaluated on held-out rows."""

import random
from statistics import mean, median

from pyspark.sql import functions as F

from quayside.models.anomalies import flag_anomalies
from quayside.models.issue_kinds import ISSUE_KINDS, KindClassifier
from quayside.models.prices import PriceModel
from quayside.runtime import create_small_df
from tests.support.comparing import rows


def test_predicts_price_from_car_model_age_and_mileage(spark):
    rng, cars = random.Random(3), []
    for car_id in range(400):
        model = rng.randrange(8)
        year = rng.uniform(2010, 2025)
        mileage = rng.uniform(0, 200_000)
        price = 5_000 * (1 + model) * 1.1 ** (year - 2020) * 0.8 ** (mileage / 100_000)
        cars.append(
            (car_id, price, f"make {model // 3}", f"model {model}", year, mileage, 90.0)
        )
    edge_cases = [
        (400, None, "make 0", "unseen", None, 1e7, None),
        (401, None, None, None, None, None, None),
    ]
    schema = "n int, price double, make string, model string, registered double, mileage double, power double"
    cars_df = create_small_df(spark, cars + edge_cases, schema)
    model = PriceModel.fit(cars_df.filter("n < 300"))
    predictions = dict(
        rows(
            model.predict(cars_df.filter("n >= 300").withColumn("price", F.lit(1.0))),
            "n",
            "predicted_price",
        )
    )
    assert (
        median(abs(predictions[car_id] / price - 1) for car_id, price, *_ in cars[300:])
        < 0.01
    )
    assert 0 < predictions[400] < predictions[401] < 100_000


def test_classifies_issue_kind_from_words(spark):
    rng, issues = random.Random(4), []
    for issue_id in range(200):
        kind = rng.choice(ISSUE_KINDS[1:])
        issues.append(
            (
                issue_id,
                kind,
                [
                    f"{kind}{rng.randrange(5)}",
                    *(f"noise{rng.randrange(30)}" for _ in range(6)),
                ],
            )
        )
    issues_df = create_small_df(
        spark, [*issues, (200, None, [])], "n int, kind string, words array<string>"
    )
    predictions = rows(
        KindClassifier.fit(issues_df.filter("n < 150")).predict(
            issues_df.filter("n >= 150")
        ),
        "kind",
        "predicted_kind",
    )
    assert mean(kind == pred for kind, pred in predictions) > 0.9 and {
        pred for _, pred in predictions
    } <= set(ISSUE_KINDS)


def test_flags_injected_anomalies_per_source(spark):
    rng = random.Random(5)
    normal_loads = [
        (
            source,
            load_id,
            int(size * rng.uniform(0.8, 1.2)),
            0.01,
            0.0,
            rng.uniform(50, 70),
        )
        for source, size in (("small", 100), ("large", 10_000))
        for load_id in range(50)
    ]
    anomalous_loads = [
        ("small", 50, 10_000, 0.01, 0.0, 60.0),
        ("small", 51, 100, 0.4, 0.0, None),
        ("large", 52, 10_000, 0.01, 0.0, 3600.0),
    ]
    schema = """source_name string, load_id bigint, n_rows bigint,
                 null_key_rate double, null_cursor_rate double, duration_seconds double"""
    flagged_df = flag_anomalies(
        create_small_df(spark, normal_loads + anomalous_loads, schema)
    ).filter("is_anomaly")
    assert rows(flagged_df, "load_id", "reasons") == [
        (50, "volume"),
        (51, "null_key_rate"),
        (52, "duration"),
    ]
