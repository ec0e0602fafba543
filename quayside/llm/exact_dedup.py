"""Exact deduplication with a two-pass Bloom filter, using only DataFrame functions.

The first pass finds the filter bits set by two or more rows. In the second, a row with any other bit is guaranteed to
be unique and skips the comparison; only the remaining duplicate candidates are shuffled and compared.

Texts are compared after collapsing each run of ASCII whitespace to a single space, and null text is treated as empty.
Among duplicates, the row with the smallest ``doc_id`` is kept. Null ids sort last, and exactly one row is kept when
ids tie. Empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.bloom import MAX_BROADCAST_WORDS, split_duplicate_candidates
from quayside.llm.frames import (
    wrap_input_columns,
    restore_input_columns,
    get_shuffle_partitions,
    checkpoint_step,
    text_or_empty,
)
from quayside.operators.keyed import join_lookup, first_by_key

DUPLICATE_GROUPS_SQL = r"""
WITH hashed AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id NULLS LAST) = 1 AS kept,
       text_sha256
FROM hashed
WINDOW same AS (PARTITION BY text_sha256)
"""


def mark_exact_duplicates(
    documents: DataFrame, max_broadcast_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per row, ignoring other columns.

    Filters larger than ``max_broadcast_words`` 64-bit words are not broadcast. This limit does not affect the result.
    """
    hashes_df = checkpoint_step(
        documents.select("doc_id", _normalized_text_hash().alias("text_sha256"))
    )
    unique_df, candidates_df = split_duplicate_candidates(
        hashes_df, hashes_df.select("text_sha256"), max_broadcast_words
    )
    candidates_df = candidates_df.withColumn(
        "salt", F.pmod(F.xxhash64("doc_id"), F.lit(get_shuffle_partitions(hashes_df)))
    )
    groups_df = candidates_df.groupBy("text_sha256").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    is_first = (
        F.row_number().over(
            Window.partitionBy("text_sha256", "salt").orderBy(
                F.asc_nulls_last("doc_id")
            )
        )
        == 1
    )
    marked_df = join_lookup(
        candidates_df.withColumn("leads", is_first), groups_df, ["text_sha256"]
    ).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "leads AND doc_id <=> keep_id AS kept",
        "text_sha256",
    )
    return marked_df.union(
        unique_df.selectExpr("doc_id", "doc_id", "1L", "true", "text_sha256")
    )


def drop_exact_duplicates(
    documents: DataFrame, max_broadcast_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Return the deduplicated rows, preserving all input columns regardless of their names."""
    df = wrap_input_columns(documents).select(
        "row", "doc_id", _normalized_text_hash().alias("text_sha256")
    )
    unique_df, candidates_df = split_duplicate_candidates(
        df, checkpoint_step(df.select("text_sha256")), max_broadcast_words
    )
    deduplicated_df = first_by_key(
        candidates_df, ["text_sha256"], [F.asc_nulls_last("doc_id"), F.col("row.text")]
    )
    return restore_input_columns(unique_df.unionByName(deduplicated_df), {})


def _normalized_text_hash() -> Column:
    # The pattern skips single spaces to avoid one replacement per word.
    return F.sha2(F.regexp_replace(text_or_empty(), r"\s(?:\s+|(?<! ))", " "), 256)
