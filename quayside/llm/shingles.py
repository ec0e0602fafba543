"""Compute each text's word shingles, ordered by document frequency across the corpus.

Shuffling one row per shingle would move many times the size of the corpus. Instead, texts are hash-partitioned into
blocks. Each block sends one packed row of local counts to every hash bucket and receives one packed row of global
counts in return. A bucket therefore receives a shingle at most once per block, however frequent it is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm import batches
from quayside.llm.frames import compute_num_groups, row_key, text_or_empty

_BLOCK_BYTES = 4 << 20
_BYTES_PER_ROW = 64
_PROFILE_SCHEMA = (
    "key binary, doc_id long, size long, node binary, tokens array<long>, levels binary"
)


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as ascending 64-bit hashes, and the shingle count per text."""
    slice_results = [
        _shingle_slice(texts[part], shingle_size) for part in batches.iter_slices(texts)
    ]
    return np.concatenate([tokens for tokens, _ in slice_results]), np.concatenate(
        [sizes for _, sizes in slice_results]
    )


def _shingle_slice(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = batches.to_byte_buffer(texts)
    starts, ends, word_counts = batches.find_runs(~batches.is_space(data), offsets)
    word_hashes = batches.hash_spans(batches.ascii_lower(data), starts, ends)
    sizes = np.minimum(word_counts, np.maximum(word_counts - shingle_size + 1, 1))
    first_word_idx = np.repeat(
        batches.sizes_to_offsets(word_counts)[:-1], sizes
    ) + batches.local_indices(sizes)
    shingles = word_hashes[first_word_idx]
    available_words = np.repeat(word_counts, sizes)
    for position in range(1, shingle_size):
        extended = batches.combine_hashes(
            shingles, word_hashes.take(first_word_idx + position, mode="clip")
        )
        shingles = np.where(position < available_words, extended, shingles)
    return batches.distinct_hashes_per_text(batches.mix64(shingles), sizes)


def build_shingle_profiles(
    documents: DataFrame, shingle_size: int, min_shared_fraction: float
) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, shingle set ``size`` and ``node`` (the set's digest, null if empty).

    If at least ``min_shared_fraction`` of a set's shingles occur in other rows, at least one row with that set also
    has ``tokens``: its shared shingles, rarest first. ``levels`` holds one byte per token, the ceiling of log2 of its
    document frequency. Counts are keyed by bucket plus 32 more hash bits, so collisions can inflate a count, but it is
    consistent across all rows that contain the shingle.
    """
    texts_df = documents.select(
        row_key().alias("key"),
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
    )
    num_groups = compute_num_groups(
        texts_df,
        texts_df.agg(F.sum(F.octet_length("text") + _BYTES_PER_ROW)).first()[0],
        _BLOCK_BYTES,
    )

    def count_block(block: pa.Table) -> pa.Table:
        tokens, doc_freqs = np.unique(
            compute_shingle_sets(block["text"].combine_chunks(), shingle_size)[0],
            return_counts=True,
        )
        buckets, sizes = np.unique(
            ((tokens >> 32) * num_groups) >> 32, return_counts=True
        )
        offsets = 4 * batches.sizes_to_offsets(sizes)
        return pa.table(
            {
                "bucket": buckets.astype(np.int64),
                "block": np.full(len(buckets), block["block"][0].as_py()),
                "cells": batches.to_binary_array(tokens.astype(np.uint32), offsets),
                "holders": batches.to_binary_array(
                    doc_freqs.astype(np.uint32), offsets
                ),
            }
        )

    def profile_block(block: pa.Table, totals: pa.Table) -> pa.Table:
        levels = batches.to_byte_buffer(
            totals.sort_by("bucket")["levels"].combine_chunks()
        )[0]
        return _profile_block(
            block,
            *compute_shingle_sets(block["text"].combine_chunks(), shingle_size),
            levels,
            min_shared_fraction,
        )

    blocks = texts_df.withColumn(
        "block", F.pmod(F.xxhash64("key"), F.lit(num_groups))
    ).groupBy("block")
    block_counts_df = blocks.applyInArrow(
        count_block, "bucket long, block long, cells binary, holders binary"
    )
    totals_df = block_counts_df.groupBy("bucket").applyInArrow(
        _aggregate_bucket, "bucket long, block long, levels binary"
    )
    return blocks.cogroup(totals_df.groupBy("block")).applyInArrow(
        profile_block, _PROFILE_SCHEMA
    )


def _aggregate_bucket(counted: pa.Table) -> pa.Table:
    hash_bytes, offsets = batches.to_byte_buffer(counted["cells"].combine_chunks())
    doc_freqs = batches.to_byte_buffer(counted["holders"].combine_chunks())[0].view(
        np.uint32
    )
    hash_idx = np.unique(hash_bytes.view(np.uint32), return_inverse=True)[1]
    levels = np.ceil(np.log2(np.bincount(hash_idx, doc_freqs))).astype(np.uint8)
    return counted.select(["bucket", "block"]).append_column(
        "levels", batches.to_binary_array(levels[hash_idx], offsets // 4)
    )


def _profile_block(
    block: pa.Table,
    tokens: np.ndarray,
    sizes: np.ndarray,
    distinct_levels: np.ndarray,
    min_shared_fraction: float,
) -> pa.Table:
    """Build one block's profiles. ``distinct_levels`` holds each distinct token's level, in ascending token order."""
    sorted_tokens = np.sort(tokens)
    shared_tokens = sorted_tokens[batches.run_start_mask(sorted_tokens)][
        distinct_levels > 0
    ]
    shared_idx = (
        pc.index_in(pa.array(tokens), pa.array(shared_tokens)).fill_null(-1).to_numpy()
    )
    levels = np.append(distinct_levels[distinct_levels > 0], np.uint8(0))[shared_idx]
    offsets = batches.sizes_to_offsets(sizes).tolist()
    digests, indices_per_doc, seen = [], [], set()
    for doc_slice in map(slice, offsets, offsets[1:]):
        digest = (
            xxhash.xxh3_128_digest(tokens[doc_slice])
            if doc_slice.stop > doc_slice.start
            else None
        )
        num_shared = np.count_nonzero(levels[doc_slice])
        is_candidate = (
            num_shared
            and num_shared
            >= int(min_shared_fraction * (doc_slice.stop - doc_slice.start))
            and digest not in seen
        )
        indices_per_doc.append(
            doc_slice.start + np.argsort(levels[doc_slice], kind="stable")[-num_shared:]
            if is_candidate
            else np.arange(0)
        )
        digests.append(digest)
        seen.add(digest)
    selected_idx = np.concatenate(indices_per_doc)
    counts = np.array([len(indices) for indices in indices_per_doc])
    return pa.table(
        {
            "key": block["key"],
            "doc_id": block["doc_id"],
            "size": sizes,
            "node": pa.array(digests, pa.binary()),
            "tokens": batches.to_list_array(
                tokens[selected_idx].view(np.int64), counts
            ),
            "levels": batches.to_binary_array(
                levels[selected_idx], batches.sizes_to_offsets(counts)
            ),
        }
    )
