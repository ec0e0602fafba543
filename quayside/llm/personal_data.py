"""Detect and redact personal data (PII) by bootstrapping from known formats, using only DataFrame functions.

Validated email addresses, IP addresses, card numbers and phone numbers are the seeds. The one or two words preceding
a seed or any other identifier-like token are context *patterns*. Patterns and the values that follow them form a
bipartite graph, and confidence is propagated through it from the seeds: a pattern scores the mean of its values, and a
value gets the damped score of its best pattern. Values of high-confidence patterns are treated as identifiers
wherever they occur in the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.expressions import (
    find_spans,
    let,
    record,
    redact,
    total,
    drop_contained_spans,
    add_extra_spans,
)
from quayside.llm.frames import (
    wrap_input_columns,
    restore_input_columns,
    checkpoint_step,
    text_or_empty,
)
from quayside.operators.keyed import join_lookup

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "identifier")

# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear in time and prevent
# stack overflows on long runs of characters.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
_CARD_PATTERN = r"[0-9](?:[ -]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"

# Matches tokens of six or more characters that contain a digit, an underscore or an at sign.
_IDENTIFIER_PATTERN = (
    r"(?<![\p{L}\w.@/-])(?=[A-Za-z./-]*+[0-9_@])[\w@][\w.@/-]{4,}[A-Za-z0-9]"
)
_PRECEDING_WORDS_PATTERN = (
    r"(?<!\p{L})(?:(\p{L}++)[^\p{L}\p{N}\n]{1,3})?(\p{L}++)[^\p{L}\p{N}\n]{1,4}\z"
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for pattern selection and confidence propagation.

    A pattern is eligible if at least ``min_values`` distinct values follow it, and a value follows it in at least
    ``min_specificity`` of its occurrences in the corpus, which excludes common words. Occurrences are counted with a
    broadcast join for up to ``max_broadcast_patterns`` patterns, and with a shuffle join above that.
    """

    iterations: int = 4
    damping: float = 0.9
    min_confidence: float = 0.6
    min_values: int = 3
    min_specificity: float = 0.25
    max_broadcast_patterns: int = 200_000


def find_personal_data(
    documents: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return ``doc_id`` and the personal data ``spans`` for each row, sorted by start and then kind.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, measured in code points. A null or empty text has
    no spans. Every row gets a result regardless of its id, and duplicate rows get identical results. A repeated value
    counts once per pattern. Other columns are ignored, and empty input gives empty output.
    """
    return _with_spans(documents, "doc_id", bootstrap)


def redact_personal_data(
    documents: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each detected span with a placeholder such as ``<EMAIL>``. Null texts and other columns are unchanged."""
    annotated = _with_spans(wrap_input_columns(documents), "row", bootstrap)
    return restore_input_columns(
        annotated, {"text": redact(F.col("row.text"), F.col("spans"))}
    )


def _with_spans(
    documents: DataFrame, passthrough_col: str, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return ``passthrough_col`` and the detected ``spans``. Only rows with a candidate identifier are shuffled."""
    text = text_or_empty()
    mentions_col = (
        F.when(text.rlike("[0-9_@]"), _extract_mentions(text))
        .otherwise(F.array())
        .alias("found")
    )
    scanned = checkpoint_step(
        documents.select(
            passthrough_col,
            F.monotonically_increasing_id().alias("number"),
            mentions_col,
        )
    )
    mentions = scanned.select("number", F.inline("found"))
    discovered_values = _discover_values(
        _build_pattern_graph(mentions, documents, bootstrap), bootstrap
    )
    extra_spans = (
        join_lookup(
            mentions.filter("NOT seed"), discovered_values, ["value"], "left_semi"
        )
        .groupBy("number")
        .agg(F.collect_list(F.struct("kind", "start", "end")).alias("further"))
    )
    has_candidate = F.array_contains("found.seed", False)
    rows = scanned.filter(has_candidate).join(extra_spans, "number", "left")
    rows = rows.unionByName(scanned.filter(~has_candidate), allowMissingColumns=True)
    spans = add_extra_spans(
        F.filter("found", lambda mention: mention.seed),
        F.coalesce("further", F.array()),
        KINDS,
    )
    return rows.select(passthrough_col, spans.alias("spans"))


def _extract_mentions(text: Column) -> Column:
    """Extract seeds and other identifier-like tokens, each with its hashed ``value`` and its context ``patterns``."""

    def to_mention(span: Column) -> Column:
        preceding_words = (
            F.regexp_extract(F.lower(span.before), _PRECEDING_WORDS_PATTERN, group)
            for group in (1, 2)
        )
        return record(
            kind=span.kind,
            start=span.start,
            end=span.end,
            seed=span.kind != KINDS[-1],
            value=F.unhex(F.md5(F.lower(span.value))),
            patterns=F.array_remove(
                F.array_distinct(_context_patterns(*preceding_words)), ""
            ),
        )

    return F.transform(
        drop_contained_spans(
            F.concat(
                _find_seed_spans(text), find_spans(text, KINDS[-1], _IDENTIFIER_PATTERN)
            ),
            KINDS,
        ),
        to_mention,
    )


def _find_seed_spans(text: Column) -> Column:
    def extract_digits(span: Column) -> Column:
        return F.regexp_replace(span.value, "[^0-9]", "")

    def is_valid_ip(span: Column) -> Column:
        return F.forall(
            F.split(span.value, r"\."), lambda octet: octet.cast("double") <= 255
        )

    def is_valid_card(span: Column) -> Column:
        return let(
            extract_digits(span),
            lambda digits: F.length(digits).between(12, 19) & _passes_luhn(digits),
        )

    return F.concat(
        find_spans(text, "email", _EMAIL_PATTERN, needs="@"),
        F.filter(find_spans(text, "ip", _IP_PATTERN), is_valid_ip),
        F.filter(find_spans(text, "card", _CARD_PATTERN), is_valid_card),
        F.filter(
            find_spans(text, "phone", _PHONE_PATTERN, needs="+"),
            lambda span: F.length(extract_digits(span)).between(9, 15),
        ),
    )


def _passes_luhn(digits: Column) -> Column:
    reversed_digits = F.split(F.reverse(digits), "").cast("array<int>")
    weighted_digits = F.transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
    return (
        total(
            F.transform(
                weighted_digits,
                lambda value: F.when(value > 9, value - 9).otherwise(value),
            )
        )
        % 10
        == 0
    )


def _context_patterns(prev_word: Column, word: Column) -> Column:
    return F.array(word, F.ltrim(F.concat_ws(" ", prev_word, word)))


def _build_pattern_graph(
    mentions: DataFrame, documents: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return the (``pattern``, ``value``) edges of eligible patterns, flagging whether the value is a ``seed``."""
    edges = checkpoint_step(
        mentions.select(F.explode("patterns").alias("pattern"), "value", "seed")
        .groupBy("pattern", "value")
        .agg(F.count("*").alias("mentions"), F.bool_or("seed").alias("seed"))
    )
    supported_patterns = edges.groupBy("pattern").agg(
        F.count("*").alias("values"), F.sum("mentions").alias("mentions")
    )
    supported_patterns = checkpoint_step(
        supported_patterns.filter(F.col("values") >= bootstrap.min_values).select(
            "pattern", "mentions"
        )
    )
    num_patterns = supported_patterns.count()
    if not num_patterns:
        return edges.limit(0)
    words = documents.select(
        F.split(F.lower(text_or_empty()), r"\P{L}+").alias("words")
    )
    words = words.select("words", F.posexplode("words"))
    ngrams = words.select(
        F.explode(
            _context_patterns(F.get("words", F.col("pos") - 1), F.col("col"))
        ).alias("pattern")
    )
    if num_patterns <= bootstrap.max_broadcast_patterns:
        ngrams = ngrams.join(F.broadcast(supported_patterns), "pattern", "left_semi")
    pattern_counts = (
        ngrams.groupBy("pattern").count().join(supported_patterns, "pattern")
    )
    specific_patterns = pattern_counts.filter(
        F.col("mentions") >= bootstrap.min_specificity * F.col("count")
    )
    return checkpoint_step(
        join_lookup(edges, specific_patterns, ["pattern"], "left_semi")
    )


def _discover_values(edges: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    """Propagate confidence from the seeds and return the values of patterns that reach ``min_confidence``."""
    if edges.filter("seed").isEmpty():
        return edges.select("value").limit(0)
    scored_edges = edges.withColumn("confidence", F.lit(0.0))
    for _ in range(bootstrap.iterations):
        value_score = F.when(F.bool_or("seed"), 1.0).otherwise(
            bootstrap.damping * F.max("confidence")
        )
        scored_values = scored_edges.groupBy("value").agg(
            value_score.cast("decimal(10, 9)").alias("trust")
        )
        # Smooth the mean with one zero-score pseudo-count so that a few values cannot give a pattern full confidence.
        confidence = (F.sum("trust").cast("double") / (F.count("*") + 1)).alias(
            "confidence"
        )
        scored_edges = checkpoint_step(
            join_lookup(
                edges,
                join_lookup(edges, scored_values, ["value"])
                .groupBy("pattern")
                .agg(confidence),
                ["pattern"],
            )
        )
    return (
        scored_edges.filter(F.col("confidence") >= bootstrap.min_confidence)
        .select("value")
        .distinct()
    )
