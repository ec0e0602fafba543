"""Best-fit bin packing of documents into training sequences, planned from a histogram of piece lengths.

Pieces of the same length are interchangeable, so best-fit decreasing only needs their counts. The plan's size depends
on the capacity rather than the corpus size. Each piece is assigned a slot by joining on its rank within its length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    parent_indices,
    local_indices,
    iter_slices,
)
from quayside.llm.frames import get_shuffle_partitions, checkpoint_step, text_or_empty
from quayside.llm.tokenizing import library_encoder, broadcast_tokenizer
from quayside.runtime import create_small_df
from quayside.session import session_settings

# The contents of one sequence, in order, as (piece length, piece count) pairs.
Layout = tuple[tuple[int, int], ...]

_SLICE_BYTES = 4 << 20
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": _SLICE_BYTES}
_PIECES_PER_SALT = 1_000_000
_SLOT_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, first_offset long, each long"


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, eos_token_id: int, capacity: int
) -> DataFrame:
    """Tokenise each text, append ``eos_token_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian 32-bit integers).
    Only a document's first piece can be shorter than ``capacity``. A null or empty text yields one piece containing
    ``eos_token_id``. Every row is a separate document, even if its id is null or duplicated. Other columns are ignored.
    """
    get_encoder = broadcast_tokenizer(
        documents.sparkSession, tokenizer_path, library_encoder
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            full_batch[rows]
            for full_batch in batches
            for rows in iter_slices(full_batch["text"], _SLICE_BYTES)
        ):
            encoded = get_encoder().encode(batch["text"])
            token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
            ids = np.insert(
                encoded.flatten().to_numpy(), np.cumsum(token_counts), eos_token_id
            ).astype("<u4")
            piece_counts = token_counts // capacity + 1
            doc_indices = parent_indices(piece_counts)
            piece_indices = local_indices(piece_counts)
            end = token_counts[doc_indices] % capacity + 1 + piece_indices * capacity
            length = np.minimum(end, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": to_binary_array(
                        ids, ids.itemsize * sizes_to_offsets(length)
                    ),
                }
            )

    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece to a sequence, adding or replacing the ``sequence_id`` and ``offset`` columns.

    Requires ``doc_id``, ``piece`` and ``length``; other columns are preserved. Sequences are numbered from 0 and
    filled without gaps. Duplicate rows each get their own slot, and empty input gives empty output. Raises
    ``ValueError`` if a length is null or outside the range 1 to ``capacity``.
    """
    row_struct = F.struct("*").alias("row")
    # The checkpoint triggers tokenisation, so cap the Arrow batch size to what a worker processes at a time.
    with session_settings(pieces.sparkSession, _ARROW_BATCH_CONF):
        checkpointed = checkpoint_step(
            pieces.drop("sequence_id", "offset").select(
                row_struct, F.col("length").cast("long")
            )
        )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(checkpointed.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    slots = create_small_df(
        pieces.sparkSession,
        _iter_slots(plan_layouts(histogram, capacity)),
        _SLOT_SCHEMA,
    )
    num_salts = max(
        get_shuffle_partitions(pieces),
        max(histogram.values(), default=0) // _PIECES_PER_SALT,
    )
    return (
        _rank_within_length(checkpointed, num_salts)
        .join(F.broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div each AS sequence_id",
            "first_offset + (rank - first_rank) % each * length AS offset",
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length``, concatenated ``ids`` and piece start ``offsets``."""
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("length"),
            F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"),
        )
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(parts.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.offset AS offsets",
        )
    )


def plan_layouts(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Layout, int]]:
    """Run best-fit decreasing on a length histogram and return (layout, number of sequences using it) pairs."""
    layouts_by_free_space: list[list[tuple[Layout, int]]] = [
        [] for _ in range(capacity)
    ] + [[((), sum(histogram.values()))]]
    for length, num_remaining in sorted(histogram.items(), reverse=True):
        while num_remaining:
            free_space = next(
                space
                for space in range(length, capacity + 1)
                if layouts_by_free_space[space]
            )
            layout, num_sequences = layouts_by_free_space[free_space].pop()
            # The best-fit sequence remains the best fit for as long as another piece of this length fits in it.
            pieces_per_sequence = min(free_space // length, num_remaining)
            num_filled = min(num_sequences, num_remaining // pieces_per_sequence)
            layouts_by_free_space[free_space - pieces_per_sequence * length].append(
                ((*layout, (length, pieces_per_sequence)), num_filled)
            )
            if num_filled < num_sequences:
                layouts_by_free_space[free_space].append(
                    (layout, num_sequences - num_filled)
                )
            num_remaining -= pieces_per_sequence * num_filled
    return [entry for bucket in layouts_by_free_space[:capacity] for entry in bucket]


def _iter_slots(layouts: list[tuple[Layout, int]]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOT_SCHEMA`` row for each length in each layout, with the range of piece ranks assigned to it."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for layout, num_sequences in layouts:
        offset = 0
        for length, num_pieces in layout:
            yield length, next_rank[length], next_rank[
                length
            ] + num_pieces * num_sequences, first_sequence, offset, num_pieces
            next_rank[length] += num_pieces * num_sequences
            offset += num_pieces * length
        first_sequence += num_sequences


def _rank_within_length(pieces: DataFrame, num_salts: int) -> DataFrame:
    """Rank the pieces of each length from 0. Salting avoids skew when most pieces have the same length."""
    salted = pieces.withColumn(
        "salt", F.pmod(F.xxhash64("row.doc_id", "row.piece"), F.lit(num_salts))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    salt_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", preceding_count.alias("earlier"))
    )
    local_rank = (
        F.row_number().over(
            Window.partitionBy("length", "salt").orderBy("row.doc_id", "row.piece")
        )
        - 1
    )
    return salted.join(salt_offsets, ["length", "salt"]).select(
        "row", "length", (F.col("earlier") + local_rank).alias("rank")
    )
