"""Exact Jaccard similarity self-join on word shingles, with results grouped into connected components.

Similar sets always share a signature (see ``prefix_signatures``), so only sets in the same posting list are compared,
and all pairs are never enumerated. Identical sets are deduplicated into one node. Each posting list is first verified
against a single pivot, which merges a cluster of near duplicates with one comparison per member. A signature is
resolved once all its sets are in one component. The remaining posting lists are verified pairwise in bounded tiles.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm import batches
from quayside.llm.bloom import split_by_members
from quayside.llm.frames import (
    wrap_input_columns,
    restore_input_columns,
    row_key,
    checkpoint_step,
)
from quayside.llm.prefix_signatures import compute_signatures
from quayside.llm.shingles import build_shingle_profiles
from quayside.operators.graph import connected_components
from quayside.operators.keyed import join_lookup, first_by_key

# Shingles in up to 64 texts are indexed individually, those in up to 1,024 in pairs, and all others in triples.
CLASS_LIMITS = (64, 1024)

_TOKENS_PER_BLOCK = 1 << 15
_SETS_PER_PACK = 256


def find_near_duplicate_groups(
    documents: DataFrame,
    words: int = 5,
    threshold: float = 0.75,
    class_limits: Sequence[int] = CLASS_LIMITS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in its connected component) for each row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text's shingle set is its distinct n-grams of ``words``
    words, or a single shingle of all its words if it is shorter; shingles are compared by 64-bit hash. Two rows are
    connected if their Jaccard similarity is at least ``threshold``. Null texts and texts without words match nothing.

    Every row is treated as a document, even if its id is duplicated or null; ``component_id`` is null only if all ids
    in the component are. Other columns are ignored, and empty input gives empty output. ``class_limits`` only affects
    performance.
    """
    components = _find_components(documents, words, threshold, class_limits)
    min_ids = components.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return join_lookup(components, min_ids, ["component"]).selectExpr(
        "doc_id", "size AS n_shingles", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the row with the minimum id, with all its columns, in each group from ``find_near_duplicate_groups``.

    If rows tie on id, only one is kept. Rows without words are deduplicated by id and text. Rows are selected using
    keys only, and a Bloom filter lets rows that are certain to be kept skip the shuffle.
    """
    keys = checkpoint_step(
        _find_components(documents, words, threshold, CLASS_LIMITS)
        .groupBy("key", "doc_id", "component")
        .count()
    )
    representatives = first_by_key(
        keys, ["component"], [F.asc_nulls_last("doc_id"), "key"]
    )
    duplicate_keys = checkpoint_step(
        join_lookup(
            keys,
            representatives.selectExpr("component", "key AS leader"),
            ["component"],
        )
        .filter("key <> leader OR count > 1")
        .selectExpr("key", "key <> leader AS loses")
    )
    rows = wrap_input_columns(documents).select("row", row_key().alias("key"))
    unique_rows, candidates = split_by_members(rows, duplicate_keys.select("key"))
    deduplicated = first_by_key(candidates, ["key"], [F.isnull("row.text")])
    return restore_input_columns(
        unique_rows.unionByName(
            deduplicated.join(duplicate_keys.filter("loses"), "key", "left_anti")
        ),
        {},
    )


def _find_components(
    documents: DataFrame, words: int, threshold: float, class_limits: Sequence[int]
) -> DataFrame:
    """Return ``key``, ``doc_id``, ``size`` and the connected ``component`` label for each row."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    profiles = checkpoint_step(build_shingle_profiles(documents, words, threshold))
    candidates = profiles.filter(F.length("levels") > 0).select(
        "node", "size", "tokens", "levels"
    )
    sets = checkpoint_step(first_by_key(candidates, ["node"], ["size"]))
    nodes = sets.selectExpr("node", "node AS component")
    postings = checkpoint_step(_build_postings(sets, ratio, class_limits)).withColumn(
        "component", F.col("node")
    )

    # Start with the set that has the lowest size-to-reach ratio (the least unique content) as the pivot. Retry with
    # pseudo-random pivots for as long as that shrinks the oversized posting lists.
    pivot_order = F.col("size") / F.col("reach")
    prev_num_oversized = float("inf")
    for attempt in count():
        postings = _with_pivots(postings, pivot_order)
        nodes = _merge_components(nodes, _find_pivot_edges(postings, sets, ratio))
        postings = _unresolved_postings(postings, nodes)
        num_unresolved, num_oversized = postings.agg(
            F.count("*"), F.count_if(F.col("components") > _SETS_PER_PACK)
        ).first()
        if not 0 < num_oversized < 0.9 * prev_num_oversized:
            break
        pivot_order = F.xxhash64("component", F.lit(attempt))
        prev_num_oversized = num_oversized
    if num_unresolved:
        nodes = _merge_components(nodes, _find_tile_edges(postings, sets, ratio))
    labelled = join_lookup(profiles, nodes, ["node"], "left")
    return labelled.select(
        "key",
        "doc_id",
        "size",
        F.coalesce("component", "node", "key").alias("component"),
    )


def _build_postings(
    sets: DataFrame, ratio: Fraction, class_limits: Sequence[int]
) -> DataFrame:
    """Build the inverted index, with one row per set and signature."""

    def index_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            full_batch[rows]
            for full_batch in record_batches
            for rows in batches.iter_slices(full_batch["levels"], 1 << 18)
        ):
            levels, offsets = batches.to_byte_buffer(batch["levels"])
            tokens = batch["tokens"].flatten().to_numpy().view(np.uint64)
            signatures = [
                compute_signatures(
                    size, tokens[span], levels[span], ratio, class_limits
                )
                for size, span in zip(
                    batch["size"].to_pylist(),
                    map(slice, offsets, offsets[1:]),
                    strict=True,
                )
            ]
            hashes, reach = map(np.concatenate, zip(*signatures, strict=True))
            postings = batch.select(["node", "size"]).take(
                batches.parent_indices(
                    [len(set_hashes) for set_hashes, _ in signatures]
                )
            )
            yield postings.append_column(
                "signature", hashes.view(np.int64)
            ).append_column("reach", reach)

    return sets.mapInArrow(
        index_batches, "node binary, size long, signature long, reach long"
    )


def _with_pivots(postings: DataFrame, order: Column) -> DataFrame:
    """Add each signature's first posting by ``order`` as ``pivot``, and prune postings that fail the size filter."""
    signature_stats = postings.groupBy("signature").agg(
        F.count("*").alias("holders"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("greatest_reach"),
        F.min(
            F.struct(order.alias("order"), "node", "size", "reach", "component")
        ).alias("pivot"),
    )
    return checkpoint_step(
        join_lookup(postings, signature_stats.filter("holders > 1"), ["signature"])
        .filter("reach >= least_size AND size <= greatest_reach")
        .select("signature", "node", "size", "reach", "component", "pivot")
    )


def _find_pivot_edges(
    postings: DataFrame, sets: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return an edge between two components wherever a set and its pivot meet the similarity threshold."""
    pairs = (
        postings.filter(
            "component <> pivot.component AND size <= pivot.reach AND pivot.size <= reach"
        )
        .selectExpr(
            "node",
            "pivot.node AS partner",
            "size + pivot.size AS sizes",
            "component",
            "pivot.component other",
        )
        .distinct()
    )
    with_partner = join_lookup(
        pairs,
        sets.selectExpr("node AS partner", "tokens AS partner_tokens"),
        ["partner"],
    )
    with_tokens = join_lookup(with_partner, sets.select("node", "tokens"), ["node"])
    overlap = F.size(F.array_intersect("tokens", "partner_tokens")).cast("long")
    return with_tokens.filter(_meets_threshold(overlap, F.col("sizes"), ratio)).select(
        "component", "other"
    )


def _meets_threshold(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, ratio: Fraction
) -> Column | np.ndarray:
    """Check the Jaccard threshold without division, given the intersection size and the sum of the two set sizes."""
    return overlap * (ratio.numerator + ratio.denominator) >= size_sum * ratio.numerator


def _merge_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel nodes so that components connected by ``edges`` share one label."""
    endpoints = checkpoint_step(edges).selectExpr(
        "explode(array(component, other)) AS node", "other AS token"
    )
    with_roots = join_lookup(
        nodes,
        connected_components(endpoints).withColumnRenamed("node", "component"),
        ["component"],
        "left",
    )
    return checkpoint_step(
        with_roots.selectExpr("node", "coalesce(root, component) AS component")
    )


def _unresolved_postings(postings: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the postings whose signature still spans multiple components, with the count in ``components``."""
    labelled = join_lookup(
        postings.select("signature", "node", "size", "reach"), nodes, ["node"]
    )
    component_counts = labelled.groupBy("signature").agg(
        F.count_distinct("component").alias("components")
    )
    return checkpoint_step(
        join_lookup(labelled, component_counts.filter("components > 1"), ["signature"])
    )


def _assign_blocks(postings: DataFrame) -> DataFrame:
    """Partition sets into blocks (``pack``) of bounded weight: by component if it is large, otherwise by signature."""
    members = postings.groupBy("node", "size", "component").agg(
        F.min("signature").alias("signature")
    )
    with_block_key = join_lookup(
        members, members.groupBy("component").count(), ["component"]
    ).withColumns(
        {
            "home": F.when(
                F.col("count") ** 2 > _SETS_PER_PACK, F.xxhash64("component")
            ).otherwise(F.col("signature")),
            "weight": F.greatest(
                F.col("size") / _TOKENS_PER_BLOCK, F.lit(1 / _SETS_PER_PACK)
            ),
        }
    )
    block_counts = with_block_key.groupBy("home").agg(
        F.ceil(F.sum("weight")).alias("shares")
    )
    block_id = F.xxhash64("home", F.pmod(F.xxhash64("node"), "shares"))
    return checkpoint_step(
        join_lookup(with_block_key, block_counts, ["home"]).select(
            "node", "component", block_id.alias("pack")
        )
    )


def _find_tile_edges(
    postings: DataFrame, sets: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return spanning edges between the similar components that have not been merged yet.

    A tile is a pair of blocks in which different components share a signature.
    """
    blocks = _assign_blocks(postings)
    block_postings = checkpoint_step(
        join_lookup(postings, blocks.select("node", "pack"), ["node"])
        .groupBy("signature", "pack")
        .agg(
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
            F.when(F.min("component") == F.max("component"), F.min("component")).alias(
                "sole"
            ),
        )
    )
    # Exclude each signature's largest component from one side of the self-join to avoid pairing up its own blocks.
    block_counts = (
        block_postings.filter("sole IS NOT NULL").groupBy("signature", "sole").count()
    )
    largest_components = first_by_key(
        block_counts, ["signature"], [F.desc("count"), "sole"]
    )
    tiles = (
        join_lookup(
            block_postings, largest_components, ["signature", "sole"], "left_anti"
        )
        .alias("a")
        .join(block_postings.alias("b"), "signature")
        .filter(
            "(a.sole IS NULL OR NOT a.sole <=> b.sole) AND a.size <= b.reach AND b.size <= a.reach"
        )
        .selectExpr("least(a.pack, b.pack) AS low", "greatest(a.pack, b.pack) AS high")
        .distinct()
    )
    block_sets = (
        blocks.join(sets, "node")
        .groupBy("pack")
        .agg(F.collect_list(F.struct("component", "size", "tokens")))
    )
    tile_sets = join_lookup(
        join_lookup(tiles, block_sets.toDF("low", "low_sets"), ["low"]),
        block_sets.toDF("high", "high_sets"),
        ["high"],
    )

    def verify_tiles(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for left, right in zip(*batch.columns, strict=True):
                yield _find_spanning_edges(left.values, right.values, ratio)

    return (
        tile_sets.select("low_sets", "high_sets")
        .mapInArrow(verify_tiles, "component binary, other binary")
        .distinct()
    )


def _find_spanning_edges(
    left: pa.StructArray, right: pa.StructArray, ratio: Fraction
) -> pa.RecordBatch:
    """Compute two blocks' pairwise overlaps by matrix product, and link each set to the first set connected to it."""
    tokens = [block.field("tokens").flatten().to_numpy() for block in (left, right)]
    common_tokens = np.intersect1d(*tokens)
    matrices = np.zeros((len(left), len(common_tokens))), np.zeros(
        (len(right), len(common_tokens))
    )
    for block, block_tokens, matrix in zip(
        (left, right), tokens, matrices, strict=True
    ):
        is_common = np.isin(block_tokens, common_tokens)
        set_indices = batches.parent_indices(
            block.field("tokens").value_lengths().to_numpy()
        )
        matrix[
            set_indices[is_common],
            np.searchsorted(common_tokens, block_tokens[is_common]),
        ] = 1
    size_sums = np.add.outer(
        left.field("size").to_numpy(), right.field("size").to_numpy()
    )
    src, dst = np.nonzero(
        _meets_threshold(matrices[0] @ matrices[1].T, size_sums, ratio)
    )
    dst = dst + len(left)
    roots = np.arange(len(left) + len(right))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, dst, roots[src])
        np.minimum.at(roots, src, roots[dst])
    components = pa.concat_arrays([left.field("component"), right.field("component")])
    edges = pa.record_batch({"component": components, "other": components.take(roots)})
    return edges.filter(roots < np.arange(len(roots)))
