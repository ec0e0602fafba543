"""Document fingerprints as invertible Bloom lookup tables (IBLTs) of paragraph digests, using only DataFrame functions.

Each distinct paragraph is inserted into three cells, one per subtable. Subtracting two tables cancels the paragraphs
common to both versions. A pure cell, which holds a single paragraph, reveals that digest, and removing it from its
other cells can make those pure too. If this peeling stalls, the difference is too large for the table and decoding is
retried with a larger one.

A paragraph is a line with surrounding whitespace trimmed; order and duplicates are ignored. Null or blank text has no
paragraphs. Rows are processed independently, so duplicate rows are preserved and empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.expressions import let, record
from quayside.llm.frames import restore_input_columns

# Cells per subtable in a stored fingerprint; enough to decode up to about 30 differing paragraphs.
DEFAULT_WIDTH = 16

_NUM_SUBTABLES = 3
_GROWTH_FACTOR = 4
_MAX_ATTEMPTS = 16
_MAX_PEELING_STEPS = 32
_PARAGRAPH_PATTERN = r"\S(?:[^\n]*\S)?"
_CELL_FIELDS = {"place": "long", "count": "int", "digests": "long", "checks": "int"}


def paragraph_digests(text: Column) -> Column:
    """Return the distinct ``xxhash64`` digests of a text's paragraphs."""
    paragraphs = F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(_PARAGRAPH_PATTERN), 0
    )
    return F.array_distinct(
        F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
    )


def fingerprint(text: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Serialise a text's IBLT as a bounded-length string: the width, the paragraph count and the non-empty cells."""

    def serialize(digests: Column) -> Column:
        table = _build_table(_entries(_signed_entries(digests, 1), F.lit(width)))
        cells = F.transform(
            table, lambda cell: F.concat_ws(":", *(cell[name] for name in _CELL_FIELDS))
        )
        return F.concat_ws(
            " ", F.lit(str(width)), F.size(digests).cast("string"), cells
        )

    return let(paragraph_digests(text), serialize)


def difference(old: Column, new: Column) -> Column:
    """Diff two stored fingerprints of equal width into ``removed`` and ``added`` digests, ``likeness`` and ``width``.

    ``likeness`` is the Jaccard similarity of the two paragraph sets, or 1 if both are empty. Returns null if either
    fingerprint is null or the tables are too small to decode the difference.
    """
    return let(
        _subtract_and_peel(old, new), lambda attempt: _summarize_diff(attempt, old)
    )


def compare_versions(
    versions: DataFrame, old_col: str, new_col: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Add or replace ``old_fingerprint``, ``new_fingerprint`` and their ``difference``, given two text columns.

    If the fingerprints are too small to decode, progressively larger tables are built from the texts.
    """
    fingerprint_cols = {
        name: F.col(name) for name in ("old_fingerprint", "new_fingerprint")
    }
    first_attempt = F.col("first")
    retry_attempt = _retry_with_larger_width(F.col("first"), F.col("old"), F.col("new"))
    diff_df = (
        versions.select(
            F.struct("*").alias("row"),
            F.col(old_col).alias("old"),
            F.col(new_col).alias("new"),
        )
        .withColumns(
            {
                f"{side}_fingerprint": fingerprint(F.col(side), width)
                for side in ("old", "new")
            }
        )
        .withColumn("first", _subtract_and_peel(*fingerprint_cols.values()))
        .withColumn(
            "last",
            F.when(_is_decoded(first_attempt), first_attempt).otherwise(retry_attempt),
        )
    )
    return restore_input_columns(
        diff_df,
        {
            **fingerprint_cols,
            "difference": _summarize_diff(
                F.col("last"), fingerprint_cols["old_fingerprint"]
            ),
        },
    )


def _subtract_and_peel(old: Column, new: Column) -> Column:
    def subtract(before: Column, after: Column) -> Column:
        negated = F.transform(
            after.cells, lambda cell: cell.withField("count", -cell["count"])
        )
        width = F.when(
            before.width != after.width, F.raise_error("the widths differ")
        ).otherwise(before.width)
        return _peel(_build_table(F.concat(before.cells, negated)), width)

    return let(
        record(old=_parse_fingerprint(old), new=_parse_fingerprint(new)),
        lambda pair: subtract(pair.old, pair.new),
    )


def _parse_fingerprint(serialized: Column) -> Column:
    def parse_cell(values: Column) -> Column:
        return record(
            **{
                name: values[i].cast(data_type)
                for i, (name, data_type) in enumerate(_CELL_FIELDS.items())
            }
        )

    def parse_table(parts: Column) -> Column:
        cells = F.transform(
            F.slice(parts, 3, F.size(parts)),
            lambda part: let(F.split(part, ":"), parse_cell),
        )
        return record(width=parts[0].cast("long"), cells=cells)

    return let(F.split(serialized, " "), parse_table)


def _signed_entries(digests: Column, sign: int) -> Column:
    return F.transform(digests, lambda digest: record(digest=digest, sign=F.lit(sign)))


def _entries(signed_digests: Column, width: Column) -> Column:
    """Expand each signed digest into three cell entries, one per subtable."""

    def build_entry(item: Column, subtable: int) -> Column:
        cell_index = subtable * width + F.pmod(
            F.xxhash64(item.digest, F.lit(subtable)), width
        )
        return record(
            place=cell_index,
            count=item.sign,
            digests=item.digest,
            checks=F.hash(item.digest),
        )

    return F.flatten(
        F.transform(
            signed_digests,
            lambda x: F.array(*(build_entry(x, i) for i in range(_NUM_SUBTABLES))),
        )
    )


def _build_table(entries: Column) -> Column:
    """Aggregate entries into a sparse table. Empty cells are omitted, so the cost is independent of the width."""

    def add_entry(cell: Column, entry: Column) -> Column:
        digests = cell.digests.bitwiseXOR(entry.digests)
        checksums = cell.checks.bitwiseXOR(entry.checks)
        return record(
            place=cell.place,
            count=cell["count"] + entry["count"],
            digests=digests,
            checks=checksums,
        )

    def group_by_cell(sorted_entries: Column) -> Column:
        def build_cell(start: Column, next_start: Column) -> Column:
            remaining = F.slice(
                sorted_entries,
                start + 2,
                F.coalesce(next_start, F.size(sorted_entries)) - start - 1,
            )
            return F.aggregate(remaining, F.get(sorted_entries, start), add_entry)

        boundaries = F.transform(
            sorted_entries,
            lambda x, i: F.when(
                ~x.place.eqNullSafe(F.get(sorted_entries, i - 1).place), i
            ),
        )
        group_starts = F.filter(boundaries, lambda start: start.isNotNull())
        return let(
            group_starts,
            lambda starts: F.transform(
                starts, lambda start, i: build_cell(start, F.get(starts, i + 1))
            ),
        )

    return F.filter(
        let(F.sort_array(entries), group_by_cell),
        lambda cell: (cell["count"] != 0) | (cell.digests != 0),
    )


def _peel(table: Column, width: Column) -> Column:
    """Try to decode a table, returning the remaining ``cells`` and the signed digests added to cancel the others."""

    def peel_step(state: Column, _: Column) -> Column:
        def cancel_digests(recovered: Column) -> Column:
            cells = _build_table(F.concat(state.cells, _entries(recovered, width)))
            next_state = record(
                cells=cells,
                found=F.concat(state.found, recovered),
                width=width,
                stalled=F.lit(False),
            )
            return F.when(F.size(recovered) > 0, next_state).otherwise(
                state.withField("stalled", F.lit(True))
            )

        pure_cells = F.filter(
            state.cells,
            lambda cell: (F.abs(cell["count"]) == 1)
            & (cell.checks == F.hash(cell.digests)),
        )
        negated = F.sort_array(
            F.transform(
                pure_cells,
                lambda cell: record(digest=cell.digests, sign=-cell["count"]),
            )
        )
        deduplicated = let(
            negated,
            lambda items: F.filter(
                items, lambda x, i: ~x.eqNullSafe(F.get(items, i - 1))
            ),
        )
        return F.when(state.stalled, state).otherwise(let(deduplicated, cancel_digests))

    empty_digests = F.array().cast("array<struct<digest: long, sign: int>>")
    initial_state = record(
        cells=table, found=empty_digests, width=width, stalled=F.lit(False)
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_PEELING_STEPS)), initial_state, peel_step
    )


def _is_decoded(attempt: Column) -> Column:
    return F.size(attempt.cells) == 0


def _retry_with_larger_width(
    failed_attempt: Column, old_text: Column, new_text: Column
) -> Column:
    """Rebuild the difference table (old minus new) at increasing widths until it decodes."""

    def retry_until_decoded(digests: Column) -> Column:
        def retry(previous: Column, _: Column) -> Column:
            attempt = let(
                previous.width * _GROWTH_FACTOR,
                lambda width: _peel(_build_table(_entries(digests, width)), width),
            )
            return F.when(_is_decoded(previous), previous).otherwise(attempt)

        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_MAX_ATTEMPTS)), failed_attempt, retry
        )

    signed_digests = F.concat(
        _signed_entries(paragraph_digests(old_text), 1),
        _signed_entries(paragraph_digests(new_text), -1),
    )
    return let(signed_digests, retry_until_decoded)


def _summarize_diff(attempt: Column, old_fingerprint: Column) -> Column:
    def filter_by_sign(sign: int) -> Column:
        return F.sort_array(
            F.filter(attempt.found, lambda x: x.sign == sign).getField("digest")
        )

    def build_summary(diff: Column) -> Column:
        similarity = F.coalesce(
            F.try_divide(
                diff.old - F.size(diff.removed), diff.old + F.size(diff.added)
            ),
            F.lit(1.0),
        )
        return record(
            removed=diff.removed,
            added=diff.added,
            likeness=similarity,
            width=attempt.width,
        )

    old_paragraph_count = F.split(old_fingerprint, " ", 3)[1].cast("int")
    decoded_diff = record(
        removed=filter_by_sign(-1), added=filter_by_sign(1), old=old_paragraph_count
    )
    return F.when(_is_decoded(attempt), let(decoded_diff, build_summary))
