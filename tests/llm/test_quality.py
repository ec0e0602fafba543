"""Test the quality classifier's held-out accuracy and score invariants."""

import random

import numpy as np
import pyarrow as pa

from quayside.llm import quality, queries
from quayside.llm.examples import sample_labelled_examples
from quayside.runtime import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    corpus,
    make_edge_case_rows,
    generate_text,
)


def create_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, label int")


def test_held_out_accuracy_exceeds_threshold(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    scored_df = queries.quality_scores(spark, data_dir)
    held_out_rows = (
        scored_df.filter("held_out")
        .join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id")
        .collect()
    )
    assert np.mean([row.predicted == row.quality for row in held_out_rows]) > 0.95


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 3))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(int)
    model = quality.fit_boosted_trees(features[:2000], labels[:2000], trees=30, depth=3)
    assert np.mean((model.probabilities(features[2000:]) > 0.5) == labels[2000:]) > 0.97


def test_text_features_are_independent_of_batching():
    texts = pa.array([text or "" for text in EDGE_CASE_TEXTS])
    unbatched_features = np.concatenate(
        [quality.extract_text_features(texts[i : i + 1]) for i in range(len(texts))]
    )
    assert np.array_equal(quality.extract_text_features(texts), unbatched_features)


def test_handles_edge_cases_and_filters_low_quality_documents(spark):
    rng = random.Random(2)
    texts = [
        generate_text(rng, 60) if doc_id % 2 else (generate_text(rng, 1) + " ") * 60
        for doc_id in range(120)
    ]
    documents_df = corpus(
        spark,
        make_edge_case_rows([*texts, generate_text(rng, 100) + " again" * 300_000]),
    )
    labels_df = create_labels_df(
        spark,
        [
            *((doc_id, doc_id % 2) for doc_id in range(80)),
            (1, 0),
            (2, None),
            (None, 1),
            (999, 1),
        ],
    )
    model = quality.fit_quality(documents_df, labels_df)
    scored_rows = quality.score_quality(documents_df, model).collect()
    assert len(scored_rows) == documents_df.count() and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not row.text}) == 1
    filtered_df = quality.filter_by_quality(documents_df, model)
    assert to_multiset(filtered_df) <= to_multiset(documents_df)
    assert {
        row.doc_id for row in filtered_df.filter("doc_id BETWEEN 80 AND 120").collect()
    } == set(range(81, 120, 2))


def test_sampling_respects_example_and_byte_limits(spark):
    documents_df = corpus(spark, [(i % 50, f"text {i % 70:05}") for i in range(200)])
    labels_df = create_labels_df(spark, [(doc_id, 1) for doc_id in range(50)])
    assert (
        sample_labelled_examples(
            documents_df, labels_df, max_examples=7, max_bytes=1000
        ).count()
        == 7
    )
    assert (
        sample_labelled_examples(
            documents_df, labels_df, max_examples=50, max_bytes=35
        ).count()
        == 3
    )


def test_empty_training_set_gives_neutral_scores(spark):
    model = quality.fit_quality(corpus(spark, []), create_labels_df(spark, []))
    assert quality.score_quality(corpus(spark, []), model).isEmpty()
    assert {
        row.score
        for row in quality.score_quality(
            corpus(spark, make_edge_case_rows()), model
        ).collect()
    } == {0.5}
