"""Bloom filters stored as DataFrames of 64-bit words, used to prefilter rows map-side and reduce shuffle volume.

These are blocked Bloom filters: each value sets three bits in one word, so a probe is a single join.
All-zero words are not stored.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.frames import checkpoint_step
from quayside.operators.keyed import join_lookup

MAX_BROADCAST_WORDS = 1 << 22

# At this load factor, the false positive rate is below 1%.
_NUM_HASHES = 3
_VALUES_PER_WORD = 4


class BloomSplit(NamedTuple):
    """The result of a Bloom filter probe: definite non-matches (``cleared``) and possible matches (``suspects``)."""

    cleared: DataFrame
    suspects: DataFrame


class _BloomFilter(NamedTuple):
    """A Bloom filter on ``column`` that is ``width`` words wide. ``words`` holds only the non-zero words."""

    column: str
    width: int
    words: DataFrame

    def split(self, rows: DataFrame, broadcast: bool) -> BloomSplit:
        mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), _bit_masks(self.column))
        # Use a generator so that the optimizer does not duplicate an expensive column expression at each use.
        probe_df = rows.select(
            "*",
            F.inline(
                F.array(
                    F.struct(_word_index(self.column, self.width), mask.alias("mask"))
                )
            ),
        )
        if broadcast:
            joined_df = probe_df.join(F.broadcast(self.words), "word", "left")
        else:
            joined_df = join_lookup(probe_df, self.words, ["word"], "left")
        is_candidate = F.expr("(coalesce(bits, 0) & mask) = mask")
        return BloomSplit(
            joined_df.filter(~is_candidate).select(rows.columns),
            joined_df.filter(is_candidate).select(rows.columns),
        )


def split_by_members(
    rows: DataFrame, members: DataFrame, max_words: int = MAX_BROADCAST_WORDS
) -> BloomSplit:
    """Split ``rows`` into definite non-members and possible members, without shuffling them.

    ``members`` is a materialized DataFrame with a single column that also exists in ``rows``.

    The filter is broadcast and has between one and ``max_words`` words. An overloaded filter has more false positives:
    it rules out about 90% of non-members at 12 members per word, and 50% at 32.
    """
    (column,) = members.columns
    width = max(1, min(members.count() // _VALUES_PER_WORD, max_words))
    return _BloomFilter(
        column, width, _build_filter_words(_settings(members, width))
    ).split(rows, broadcast=True)


def split_duplicate_candidates(
    rows: DataFrame, keys_df: DataFrame, max_words: int = MAX_BROADCAST_WORDS
) -> BloomSplit:
    """Split ``rows`` into those whose key is definitely unique and duplicate candidates, without shuffling them.

    ``keys_df`` is a materialized DataFrame with a single column that also exists in ``rows``.

    The filter holds the bits that are set more than once, so it grows with the input. If it exceeds ``max_words`` words,
    only the narrow ``keys_df`` is joined to it, and the confirmed duplicates are used to build a filter within the limit.
    """
    (column,) = keys_df.columns
    width = 1 + keys_df.count() // _VALUES_PER_WORD
    duplicate_filter = _BloomFilter(
        column, width, _build_filter_words(_find_duplicates(_settings(keys_df, width)))
    )
    if duplicate_filter.words.count() <= max_words:
        return duplicate_filter.split(rows, broadcast=True)
    return split_by_members(
        rows,
        checkpoint_step(
            _find_duplicates(duplicate_filter.split(keys_df, broadcast=False).suspects)
        ),
        max_words,
    )


def _word_index(column: str, width: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(width)).alias("word")


def _bit_masks(column: str) -> list[Column]:
    return [
        F.expr(f"shiftleft(1L, int(pmod(xxhash64({seed}, {column}), 64)))")
        for seed in range(_NUM_HASHES)
    ]


def _settings(keys_df: DataFrame, width: int) -> DataFrame:
    """Return one ``(word, bit)`` row for each filter bit that each key sets."""
    (column,) = keys_df.columns
    return keys_df.select(
        _word_index(column, width),
        F.explode(F.array_distinct(F.array(*_bit_masks(column)))).alias("bit"),
    )


def _find_duplicates(rows: DataFrame) -> DataFrame:
    return rows.groupBy(rows.columns).count().filter("count > 1").select(rows.columns)


def _build_filter_words(bits_df: DataFrame) -> DataFrame:
    return checkpoint_step(bits_df.groupBy("word").agg(F.bit_or("bit").alias("bits")))
