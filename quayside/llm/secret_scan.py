"""Detect credentials with regex patterns and randomness tests, using only DataFrame functions.

Patterns match assignments, access keys and long hexadecimal strings. In addition, every long token is run through the
tests in ``randomness`` and reported unless they reject it as non-random. The tests gain power with token length, so
the Benjamini-Hochberg procedure sets a cutoff for each encoding and length bucket, across the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm import randomness
from quayside.llm.expressions import bare, find_spans, let, record, add_extra_spans
from quayside.llm.frames import checkpoint_step, text_or_empty

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]++)"""
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}+"
_HEX_PATTERN = "[0-9a-f]{32,}+"
_MIN_ASSIGNED_LENGTH = 8

# P-values are binned on a log scale with this many bins (grades) per halving, which bounds the histogram size.
_GRADES_PER_HALVING = 8
_MIN_P_VALUE = 2.0**-64


def find_secrets(
    documents: DataFrame, min_length: int = 20, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of suspected secrets for each row, sorted by start, then kind.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points. A ``random`` span is a
    token of at least ``min_length`` symbols that is not contained in another span. Of the tokens rejected as
    non-random, the expected fraction that are actually random is at most about ``false_discovery_rate``.

    Null or empty text has no spans. Every row gets a result regardless of its id, and duplicate rows get identical
    results. Other columns are ignored, and empty input gives empty output. Secret values are never written to the
    shared directory.
    """
    text = text_or_empty()
    tokens = find_spans(
        text, KINDS[-1], f"[A-Za-z0-9+/_-]{{{max(min_length, 2)},}}+={{0,2}}"
    )
    graded_tokens = F.filter(
        F.transform(tokens, _grade_span), lambda token: token.isNotNull()
    )
    scanned_df = checkpoint_step(
        documents.select(
            "doc_id",
            _find_pattern_spans(text).alias("patterned"),
            graded_tokens.alias("tokens"),
        )
    )
    cutoffs = _compute_grade_cutoffs(
        scanned_df.select(F.inline("tokens")), false_discovery_rate
    )
    random_tokens = F.filter(
        "tokens",
        lambda token: F.coalesce(token.grade < cutoffs[token.stratum], F.lit(True)),
    )
    return scanned_df.select(
        "doc_id",
        add_extra_spans(F.col("patterned"), random_tokens, KINDS).alias("spans"),
    )


def _find_pattern_spans(text: Column) -> Column:
    assignments = F.filter(
        find_spans(text, "assign", _ASSIGNMENT_PATTERN),
        lambda span: F.length(F.regexp_extract(span.value, _ASSIGNMENT_PATTERN, 1))
        >= _MIN_ASSIGNED_LENGTH,
    )
    assignments = F.when(
        text.contains("=") | text.contains(":"), assignments
    ).otherwise(F.array())
    access_keys = find_spans(text, "access", _ACCESS_KEY_PATTERN, needs="AKIA")
    return bare(
        F.concat(assignments, access_keys, find_spans(text, "hex", _HEX_PATTERN))
    )


def _grade_span(span: Column) -> Column:
    """Return the span with its ``stratum`` and ``grade`` (binned negative log p-value); null if no encoding matches."""

    def build_graded_span(token: Column, encoding: Column) -> Column:
        p_value = F.greatest(
            randomness.combine_p_values(
                randomness.randomness_p_values(token, encoding)
            ),
            F.lit(_MIN_P_VALUE),
        )
        stratum = F.concat_ws("/", encoding, F.floor(2 * F.log2(F.length(token))))
        grade = F.floor(-_GRADES_PER_HALVING * F.log2(p_value))
        fields = record(
            kind=span.kind, start=span.start, end=span.end, stratum=stratum, grade=grade
        )
        return F.when(encoding.isNotNull(), fields)

    unpadded = F.substring_index(span.value, "=", 1)
    return let(
        unpadded,
        lambda token: let(
            randomness.infer_encoding(token),
            lambda encoding: build_graded_span(token, encoding),
        ),
    )


def _compute_grade_cutoffs(tokens_df: DataFrame, false_discovery_rate: float) -> Column:
    """Return a map from stratum to the lowest grade that is rejected as non-random.

    The result is small enough to collect: there are 8 encodings and at most 62 length buckets.
    """
    stratum_window = Window.partitionBy("stratum")
    tail_fraction = F.sum("count").over(
        stratum_window.orderBy(F.desc("grade"))
    ) / F.sum("count").over(stratum_window)
    is_rejected = (
        F.pow(2.0, -F.col("grade") / _GRADES_PER_HALVING)
        <= false_discovery_rate * tail_fraction
    )
    histogram_df = (
        tokens_df.groupBy("stratum", "grade")
        .count()
        .withColumn("dismissed", is_rejected)
    )
    cutoffs = histogram_df.filter("dismissed").groupBy("stratum").min("grade").collect()
    return F.create_map(*(F.lit(value) for row in cutoffs for value in row)).cast(
        "map<string, long>"
    )
