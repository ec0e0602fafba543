"""Size-limited samples of labelled documents for training classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.frames import text_or_empty
from quayside.runtime import create_small_df


def sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Sample the full ``text`` and ``label`` of up to ``max_examples`` distinct texts, at most ``max_bytes`` in total.

    ``labels`` has the columns ``doc_id`` and ``label``. Null ids and labels other than 0 or 1 are ignored, and
    conflicting labels for an id or text resolve to 1. Rows are sampled in hash order, so the result does not depend
    on input partitioning. The ``example`` column holds the hash of the text.
    """
    sampled_labels_df = (
        labels.filter(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts_df = documents.select("doc_id", text_or_empty().alias("text")).withColumn(
        "example", F.xxhash64("text")
    )
    candidates_df = (
        texts_df.join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("example")
        .agg(F.min("doc_id"), F.max("label"), F.max(F.octet_length("text")))
        .orderBy("example")
        .limit(max_examples)
    )
    selected, remaining_bytes = [], max_bytes
    for *example, num_bytes in candidates_df.collect():
        if num_bytes <= remaining_bytes:
            selected.append(example)
            remaining_bytes -= num_bytes
    sample_df = create_small_df(
        documents.sparkSession, selected, "example long, doc_id long, label int"
    )
    return (
        texts_df.join(F.broadcast(sample_df), ["doc_id", "example"])
        .select("example", "text", "label")
        .distinct()
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
