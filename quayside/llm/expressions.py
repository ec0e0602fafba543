"""Array and span expressions that run entirely in the JVM and scale roughly linearly with text length."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_CONTEXT_CHARACTERS = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark does no subexpression elimination in array functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def record(**fields: Column) -> Column:
    """Build a struct from the given named fields."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def total(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with ``combine``, doubling the stride at each step."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(
                combine(F.get(acc, i - stride), x)
            ),
        )

    def scan(array: Column) -> Column:
        steps = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(
            F.transform(steps, lambda step: F.pow(2.0, step).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)


def find_spans(text: Column, kind: str, pattern: str, needs: str = "") -> Column:
    """Find the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, the matched ``value``, and limited left
    context in ``before`` that stops at the previous match. Texts without the substring ``needs`` are skipped.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            matches, lambda match, i: F.length(F.get(gaps, i)) + F.length(match)
        )
        return F.transform(
            prefix_scan(segment_lengths, lambda acc, x: acc + x),
            lambda end, i: record(
                kind=F.lit(kind),
                start=end - F.length(F.get(matches, i)),
                end=end,
                value=F.get(matches, i),
                before=F.right(F.get(gaps, i), F.lit(_CONTEXT_CHARACTERS)),
            ),
        )

    def locate_matches(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            let(F.split(text, pattern), lambda gaps: build_spans(matches, gaps)),
        )

    spans = F.when(
        text.contains(needs),
        let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches),
    )
    return F.coalesce(spans, F.array())


def bare(spans: Column) -> Column:
    """Select only the ``kind``, ``start`` and ``end`` fields of each span."""
    return F.transform(
        spans, lambda span: record(kind=span.kind, start=span.start, end=span.end)
    )


def drop_contained_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start, then by ``kinds`` order, and drop spans of the last kind that are contained in another."""

    def drop_contained(sorted_spans: Column) -> Column:
        def should_keep(span: Column, prev_max_end: Column) -> Column:
            return (span.kind != kinds[-1]) | (
                span.end > F.coalesce(prev_max_end, F.lit(0))
            )

        max_ends = prefix_scan(sorted_spans.getField("end"), F.greatest)
        return let(
            max_ends,
            lambda ends: F.filter(
                sorted_spans, lambda span, i: should_keep(span, F.get(ends, i - 1))
            ),
        )

    kind_order = F.lit(list(kinds))
    keyed = F.transform(
        spans,
        lambda span: record(
            start=span.start, rank=F.array_position(kind_order, span.kind), span=span
        ),
    )
    return let(F.sort_array(keyed).getField("span"), drop_contained)


def add_extra_spans(base: Column, extra: Column, kinds: Sequence[str]) -> Column:
    """Merge ``base`` with the ``extra`` spans not already covered, sorted and reduced to their kind and offsets."""
    return drop_contained_spans(F.concat(bare(base), bare(extra)), kinds)


def redact(text: Column, spans: Column) -> Column:
    """Replace each of the sorted spans with ``<KIND>``. Overlapping spans are merged and take the first span's kind."""

    def build_redacted_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 is fixed-width, so slicing needs no scan. Prepend a BOM so that a BOM in the text is preserved.
            segment = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), segment), "UTF-32")

        def redact_segment(span: Column, i: Column) -> Column:
            start = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            placeholder = F.format_string("<%s>", F.upper(span.kind))
            return F.when(
                span.start >= start,
                F.concat(slice_text(start, span.start), placeholder),
            )

        tail = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat_ws("", F.transform(spans, redact_segment), tail)

    inputs = record(
        wide=F.encode(text, "UTF-32"),
        reached=prefix_scan(spans.getField("end"), F.greatest),
    )
    return F.when(
        F.size(spans) > 0, let(inputs, lambda x: build_redacted_text(x.wide, x.reached))
    ).otherwise(text)
