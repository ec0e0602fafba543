"""Exact substring deduplication: use suffix arrays to remove every passage that occurs more than once in a corpus.

A *window* is a substring of the minimum length that counts as a duplicate. Its *anchor* (minimizer) is the smallest
hash of its fixed-length substrings, so equal windows have equal anchors. Texts are split into *segments*, runs of
windows with the same anchor. This partitions the corpus into many independent collections of short strings, as the
column-wise construction in ``collection_bwt`` requires. A window is a duplicate if its suffix shares a prefix of at
least the window length with a neighbour in its collection's suffix array.

Three lossless reductions are applied first. A segment with a unique anchor has no duplicate windows unless it is
periodic. Identical segments are duplicates in full and are added to the collection only once, so a passage with a
billion copies becomes one string. Finally, the substring shared by all windows of an anchor is replaced with a single
symbol, because construction time is quadratic in string length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm import batches
from quayside.llm.collection_bwt import build_suffix_arrays
from quayside.llm.frames import (
    compute_num_groups,
    row_key,
    checkpoint_step,
    text_or_empty,
)
from quayside.operators.keyed import join_lookup, union_all
from quayside.runtime import new_scratch_path
from quayside.sinks.line_files import to_arrow_uri

_SLICE_BYTES = 1 << 16
_SEGMENTS_PER_COLLECTION = 512
_SEGMENTS_PER_BUCKET = 2048
_SEGMENT_SCHEMA = """key binary, base long, settled boolean,
                      start long, end long, anchor long, digest binary, periodic boolean"""
_RANGE_SCHEMA = "key binary, start long, end long"


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = 400, max_variants: int = 512
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of length ``min_bytes`` that also occurs at another position.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (maximal byte ranges, as ``start`` and exclusive ``end``) and ``kept``
    (the remaining bytes) for each row. A range may begin or end inside a multi-byte character. All occurrences are
    removed, including overlapping ones within a text, and matches never cross text boundaries. Null text is treated as
    empty. Each row is a separate text regardless of its id, so duplicate rows match each other. Other columns are
    ignored, and empty input gives empty output.

    An anchor with more than ``max_variants`` distinct segments is split further using longer anchors. This bounds the
    work per task without changing the result.
    """
    texts_df = documents.select(
        "doc_id", row_key().alias("key"), text_or_empty().cast("binary").alias("data")
    )
    strings = texts_df.selectExpr("key", "0L AS base", "false AS settled", "data")
    range_dfs, choices = [], 1 + min_bytes // 3
    while True:
        duplicates_df, candidates_df = _build_collections(
            strings, min_bytes, choices, max_variants
        )
        counts_by_skew = dict(candidates_df.groupBy("crowded").count().collect())
        range_dfs += [
            duplicates_df,
            checkpoint_step(
                _find_duplicate_ranges(
                    candidates_df.filter("NOT crowded"),
                    counts_by_skew.get(False),
                    min_bytes,
                    choices,
                )
            ),
        ]
        if True not in counts_by_skew:
            break
        # The loop terminates: at choices == 1 the anchor is the hash of the whole window, so it has a single variant.
        strings = candidates_df.filter("crowded").selectExpr(
            "key", "start AS base", "settled", "data"
        )
        choices = max(1, choices // 8)
    ranges_df = (
        union_all(range_dfs)
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("all"))
    )
    joined_df = join_lookup(
        texts_df,
        checkpoint_step(
            ranges_df.select("key", _merge_ranges(F.col("all")).alias("removed"))
        ),
        ["key"],
        "left",
    )
    return joined_df.withColumn("removed", F.coalesce("removed", F.array())).select(
        "doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        "removed",
        _remaining_bytes().alias("kept"),
    )


def _build_collections(
    strings: DataFrame, window: int, choices: int, max_variants: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ranges of exact-duplicate segments, and the distinct segments that share an anchor, with their bytes.

    Each string starts at offset ``base`` in the text identified by ``key``. A ``settled`` string is a known duplicate
    and is retained only so that other strings can match against it.
    """
    segments_df = checkpoint_step(
        strings.mapInArrow(
            partial(_split_into_segments, window, choices), _SEGMENT_SCHEMA
        )
    )
    may_match = F.expr("count(*) > 1 OR bool_or(periodic) AS may_match")
    shared_anchors_df = segments_df.groupBy("anchor").agg(may_match).filter("may_match")
    shared_segments_df = checkpoint_step(
        join_lookup(segments_df, shared_anchors_df, ["anchor"], "left_semi")
    )
    variants_df = checkpoint_step(
        shared_segments_df.groupBy("anchor", "digest", "periodic")
        .agg(
            F.expr("count(*) > 1 AS copied"),
            F.expr("min(struct(key, base, start, end, settled)) AS one"),
        )
        .selectExpr("anchor", "digest", "periodic", "copied", "one.*")
        .withColumn("settled", F.expr("settled OR copied"))
    )
    duplicates_df = join_lookup(
        shared_segments_df.filter("NOT settled"),
        variants_df.filter("copied"),
        ["digest"],
        "left_semi",
    )
    unresolved_anchors_df = (
        variants_df.groupBy("anchor")
        .agg(
            may_match,
            F.count("*").alias("variants"),
            F.bool_and("settled").alias("decided"),
        )
        .filter("may_match AND NOT decided")
        .select(
            "anchor",
            ((F.col("variants") > max_variants) & F.lit(choices > 1)).alias("crowded"),
        )
    )
    candidate_ranges_df = (
        join_lookup(variants_df, unresolved_anchors_df, ["anchor"])
        .groupBy("key", "base")
        .agg(
            F.collect_list(
                F.struct("anchor", "crowded", "settled", "start", "end")
            ).alias("wanted")
        )
    )
    candidates_df = (
        join_lookup(strings, candidate_ranges_df, ["key", "base"])
        .select("key", "base", "data", F.inline("wanted"))
        .withColumn(
            "data", F.expr("substring(data, int(start - base + 1), int(end - start))")
        )
    )
    return duplicates_df.select("key", "start", "end"), checkpoint_step(
        candidates_df.drop("base", "end").distinct()
    )


def _split_into_segments(
    window: int, choices: int, strings: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split strings into segments of at most ``choices`` windows. Each window has ``choices`` candidate anchors."""
    for batch in (
        input_batch[part]
        for input_batch in strings
        for part in batches.iter_slices(input_batch["data"], _SLICE_BYTES)
    ):
        data, offsets = batches.to_byte_buffer(batch["data"])
        if len(data) < window:
            continue
        anchors = _compute_anchors(data, window, choices)
        start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        boundaries = np.unique(
            np.concatenate(
                [np.flatnonzero(batches.run_start_mask(anchors)), offsets, start_limits]
            )
        )
        row_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        segments_per_run = np.where(
            boundaries[:-1] < start_limits[row_idx],
            -(-np.diff(boundaries) // choices),
            0,
        )
        run_idx = batches.parent_indices(segments_per_run)
        starts = boundaries[run_idx] + choices * batches.local_indices(segments_per_run)
        ends = np.minimum(starts + choices, boundaries[run_idx + 1]) + window - 1
        source_rows, raw_bytes = (
            batch.drop_columns("data").take(row_idx[run_idx]),
            data.tobytes(),
        )
        shift = source_rows["base"].to_numpy() - offsets[row_idx[run_idx]]
        segments = (
            raw_bytes[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        )
        if segment_metadata := [
            (xxhash.xxh3_128_digest(segment), _is_periodic(segment, window))
            for segment in segments
        ]:
            yield pa.record_batch(
                [
                    *source_rows.columns,
                    starts + shift,
                    ends + shift,
                    anchors[starts],
                    *zip(*segment_metadata, strict=True),
                ],
                [
                    *source_rows.column_names,
                    "start",
                    "end",
                    "anchor",
                    "digest",
                    "periodic",
                ],
            )


def _is_periodic(segment: bytes, window: int) -> bool:
    """Check whether the bytes covered by all of a segment's windows recur, which they must if two windows are equal."""
    last_start = len(segment) - window
    return segment.find(segment[last_start:window], last_start + 1) >= 0


def _compute_anchors(data: np.ndarray, window: int, choices: int) -> np.ndarray:
    """Compute the anchor of the window at every position, in chunks that fit in the CPU cache."""

    def compute_chunk_anchors(start: int) -> np.ndarray:
        hashes = _substring_hashes(
            data[start : start + _SLICE_BYTES + window - 1], window - choices + 1
        )
        return _sliding_reduce(hashes, choices, np.minimum)

    return np.concatenate(
        [
            compute_chunk_anchors(start)
            for start in range(0, len(data) - window + 1, _SLICE_BYTES)
        ]
    )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashes = _sliding_reduce(
        data.astype(np.uint64),
        length,
        lambda left, right: batches.combine_hashes(left ^ (left >> 29), right),
    )
    return batches.mix64(hashes).view(np.int64)


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, doubling the covered width at each step."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_duplicate_ranges(
    segments_df: DataFrame, num_segments: int | None, window: int, choices: int
) -> DataFrame:
    """Return the byte ranges covered by duplicate windows, skipping segments already marked ``settled``."""
    scratch_uri = to_arrow_uri(
        segments_df.sparkSession,
        new_scratch_path(segments_df.sparkSession, "transforms"),
    )

    def search_bucket(bucket: pa.Table) -> pa.Table:
        rows = _with_symbols(
            bucket.sort_by("anchor").combine_chunks().to_batches()[0], window, choices
        )
        rows = rows.sort_by("match_length")
        starts = np.flatnonzero(batches.run_start_mask(rows["anchor"].to_numpy()))
        starts = starts[
            batches.run_start_mask(starts // _SEGMENTS_PER_COLLECTION)
        ].tolist()
        collections = [
            rows[part] for part in map(slice, starts, [*starts[1:], len(rows)])
        ]
        indexes = build_suffix_arrays(
            [collection["symbols"] for collection in collections],
            *FileSystem.from_uri(scratch_uri),
        )
        return pa.Table.from_batches(
            [
                _extract_duplicate_ranges(collection, *index, window)
                for collection, index in zip(collections, indexes, strict=True)
            ]
        )

    bucket_id = F.pmod(
        F.xxhash64("anchor"),
        F.lit(compute_num_groups(segments_df, num_segments, _SEGMENTS_PER_BUCKET)),
    )
    return (
        segments_df.withColumn("bucket", bucket_id)
        .groupBy("bucket")
        .applyInArrow(search_bucket, _RANGE_SCHEMA)
    )


def _with_symbols(rows: pa.RecordBatch, window: int, choices: int) -> pa.RecordBatch:
    """Replace ``data`` with ``symbols`` and ``match_length`` (window length in symbols). Rows must be sorted by anchor.

    If all segments of an anchor contain the same anchor substring exactly once, it is replaced with one new symbol.
    """
    (data, offsets), anchors, anchor_length = (
        batches.to_byte_buffer(rows["data"]),
        rows["anchor"].to_numpy(),
        window - choices + 1,
    )
    hashes = _substring_hashes(data, anchor_length)
    row_idx = batches.parent_indices(np.diff(offsets))
    hits = np.flatnonzero(
        (hashes == anchors[row_idx[: len(hashes)]])
        & (row_idx[: len(hashes)] == row_idx[anchor_length - 1 :])
    )
    _, first_hit, n_hits = np.unique(
        row_idx[hits], return_index=True, return_counts=True
    )
    _, group_starts, group_idx = np.unique(
        anchors, return_index=True, return_inverse=True
    )
    substrings = np.lib.stride_tricks.sliding_window_view(data, anchor_length)[
        hits[first_hit]
    ]
    is_compressible = (n_hits == 1) & (
        substrings == substrings[group_starts[group_idx]]
    ).all(axis=1)
    is_compressed = np.logical_and.reduceat(is_compressible, group_starts)[group_idx]

    positions = hits[first_hit][is_compressed]
    symbols = data.astype(np.uint32)
    symbols[positions] = 256 + group_idx[is_compressed]
    symbols = np.delete(
        symbols, (positions[:, None] + np.arange(1, anchor_length)).ravel()
    )
    num_removed = is_compressed * (anchor_length - 1)
    strings = batches.to_list_array(symbols, np.diff(offsets) - num_removed)
    return (
        rows.drop_columns("data")
        .append_column("symbols", strings)
        .append_column("match_length", window - num_removed)
    )


def _extract_duplicate_ranges(
    collection: pa.RecordBatch, suffix_array: np.ndarray, lcp: np.ndarray, window: int
) -> pa.RecordBatch:
    sizes = collection["symbols"].value_lengths().to_numpy()
    offsets = batches.sizes_to_offsets(sizes)
    matches = np.flatnonzero(
        lcp >= np.repeat(collection["match_length"].to_numpy(), sizes)[suffix_array]
    )
    is_duplicate = np.zeros(len(suffix_array), bool)
    is_duplicate[suffix_array[matches]] = is_duplicate[suffix_array[matches - 1]] = True
    starts, ends, run_counts = batches.find_runs(is_duplicate, offsets)
    row_idx = batches.parent_indices(run_counts)
    shift = (collection["start"].to_numpy() - offsets[:-1])[row_idx]
    ranges = {
        "key": collection["key"].take(row_idx),
        "start": starts + shift,
        "end": ends + shift + window - 1,
    }
    return pa.record_batch(ranges).filter(
        ~collection["settled"].to_numpy(zero_copy_only=False)[row_idx]
    )


def _merge_ranges(ranges: Column) -> Column:
    """Merge sorted ranges that overlap or are adjacent. Ranges are never nested, as each comes from distinct windows."""
    first_ranges = F.filter(
        ranges, lambda span, i: (i == 0) | (span.start > F.get(ranges, i - 1).end)
    )
    last_ranges = F.filter(
        ranges,
        lambda span, i: F.coalesce(span.end < F.get(ranges, i + 1).start, F.lit(True)),
    )
    return F.zip_with(
        first_ranges,
        last_ranges,
        lambda first, last: F.struct(first.start.alias("start"), last.end.alias("end")),
    )


def _remaining_bytes() -> Column:
    """Return the bytes of ``data`` outside the ``removed`` ranges. Casting to and from string preserves the bytes."""
    gaps = F.zip_with(
        F.array_prepend("removed.end", F.lit(0).cast("long")),
        F.array_append("removed.start", F.length("data").cast("long")),
        lambda start, end: F.substring(
            "data", (start + 1).cast("int"), (end - start).cast("int")
        ).cast("string"),
    )
    return F.concat_ws("", gaps).cast("binary")
