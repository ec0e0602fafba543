"""Test the toxicity models' held-out accuracy and probability normalization."""

import random

import numpy as np
import pytest

from quayside.llm import queries, toxicity
from quayside.runtime import create_small_df
from tests.llm.corpora import corpus, make_edge_case_rows, generate_text

LABEL_SCHEMA = "doc_id long, label int"


def generate_toxic_text(rng, suffix):
    # Nonsense words stand in for real toxic terms.
    return " ".join(
        f"{generate_text(rng, 20)} {rng.choice(['zzyx', 'qwop'])}{suffix}"
        for _ in range(4)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    texts = [
        generate_toxic_text(rng, "ish") if doc_id % 5 == 0 else generate_text(rng, 84)
        for doc_id in range(400)
    ]
    labels = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)),
        (0, 0),
        (7, None),
        (None, 1),
    ]
    return toxicity.fit_toxicity(
        corpus(spark, make_edge_case_rows(texts)),
        create_small_df(spark, labels, LABEL_SCHEMA),
    )


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir)
    held_out_rows = (
        scored_df.filter("held_out")
        .join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id")
        .collect()
    )
    assert np.mean([row.predicted for row in held_out_rows if row.toxic]) > 0.9
    assert np.mean([row.predicted for row in held_out_rows if not row.toxic]) < 0.02


def test_conditional_probabilities_sum_to_one_for_both_models(model):
    unseen_token = np.int32(12345)
    tokens = np.append(model.tokens.to_numpy(), unseen_token)
    for context in [*model.contexts[:: len(model.contexts) // 20], 0, unseen_token]:
        sums = model.probabilities(np.full(len(tokens), context, np.int32), tokens).sum(
            axis=0, dtype=float
        )
        assert sums == pytest.approx([1, 1], abs=1e-4)


def test_scores_unseen_inflections_and_edge_case_rows(spark, model):
    rng = random.Random(4)
    rows = make_edge_case_rows(
        [
            generate_text(rng, 84),
            generate_text(rng, 84) * 3000,
            generate_toxic_text(rng, "ers").upper(),
            generate_toxic_text(rng, "") * 3000,
        ]
    )
    scored_rows = toxicity.score_toxicity(corpus(spark, rows), model).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {row.doc_id for row in scored_rows if row.score >= 0.3} == {2, 3}
    assert {row.score for row in scored_rows if not row.text} == {0}


def test_empty_training_set_gives_neutral_scores(spark):
    empty_model = toxicity.fit_toxicity(
        corpus(spark, []), create_small_df(spark, [], LABEL_SCHEMA)
    )
    assert toxicity.score_toxicity(corpus(spark, []), empty_model).isEmpty()
    assert {
        row.score
        for row in toxicity.score_toxicity(
            corpus(spark, make_edge_case_rows()), empty_model
        ).collect()
    } == {0.5}
