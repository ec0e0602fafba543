"""Score toxicity as the per-token log-likelihood ratio of toxic and non-toxic Kneser-Ney bigram models.

Most n-grams are too rare to estimate a per-class rate, so two independently fitted models would differ mostly by
noise. Both therefore back off to shared counts: an n-gram's discounted count is split between the classes according to
the class prior, unless its own class counts show evidence of a polarity. Each word is predicted as a sequence of
progressively longer stems followed by the full word, so an unseen inflection inherits the polarity of its stem.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import batches
from quayside.llm.examples import sample_labelled_examples, sigmoid
from quayside.llm.frames import checkpoint_step, text_or_empty

_DISCOUNT = 0.75
_STEM_LENGTHS = (4, 6)
_CALIBRATION_FOLDS = 5

# Possible n-gram polarities, as shifts in the log-odds of toxicity, and their prior probabilities.
_POLARITIES = np.array([-3.0, 0.0, 3.0, 6.0])
_POLARITY_PRIOR = np.array([0.001, 0.997, 0.001, 0.001])
_MIN_POLARITY = 0.5

# Ratios beyond roughly this magnitude are compressed so that a few outliers do not flatten the calibration curve.
_RATIO_SCALE = 0.003

# Byte length of a UTF-8 character, indexed by its leading byte.
_UTF8_CHAR_LENGTHS = 1 + np.searchsorted([0xC0, 0xE0, 0xF0], np.arange(256), "right")


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class bigram models: ``P(token | context) = direct[bigram] + backoff[context] * continuation[token]``.

    Each array has one column per class and one row per key, plus a final row for unseen keys.
    """

    tokens: pd.Index
    continuation: np.ndarray
    contexts: pd.Index
    backoff: np.ndarray
    bigrams: pd.Index
    direct: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def probabilities(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the non-toxic and toxic probabilities of each token given its context."""
        backoff = self.backoff.take(self.contexts.get_indexer(contexts), axis=0)
        continuation = self.continuation.take(self.tokens.get_indexer(tokens), axis=0)
        return (
            self.direct.take(
                self.bigrams.get_indexer(_bigram_keys(contexts, tokens)), axis=0
            )
            + backoff * continuation
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return each text's non-toxic and toxic mean log-likelihood per token, or 0 if it has no tokens."""
        tokens, counts = _tokenize(texts)
        log_probs = np.log(self.probabilities(_previous_tokens(tokens, counts), tokens))
        text_idx = batches.parent_indices(counts)
        return np.column_stack(
            [
                np.bincount(text_idx, column, len(texts)) / np.maximum(counts, 1)
                for column in log_probs.T
            ]
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_bytes: int = 24 << 20,
) -> ToxicityModel:
    """Fit a model on a bounded sample of labelled documents (see ``sample_labelled_examples``); label 1 is toxic.

    ``max_bytes`` therefore also bounds the size of the model, which is collected and broadcast. One fifth of the
    sample is held out to calibrate ratios to probabilities. With no training examples, every text scores 0.5.
    """
    examples_df = checkpoint_step(
        sample_labelled_examples(documents, labels, max_examples, max_bytes)
    )
    is_holdout = F.pmod("example", F.lit(_CALIBRATION_FOLDS)) == 0
    model = _estimate_model(
        *_collect_counts(
            checkpoint_step(_count_bigrams(examples_df.where(~is_holdout)))
        )
    )
    ratio = _log_odds(documents.sparkSession, model, without_words=0.0).alias("ratio")
    holdout = (
        examples_df.where(is_holdout).select(ratio, "label").toArrow().sort_by("ratio")
    )
    slope, intercept = _fit_platt_scaling(
        holdout["ratio"].to_numpy(), holdout["label"].to_numpy()
    )
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a ``score`` column between 0 and 1, computed from the full ``text`` and no other column.

    Null text or text without words scores 0, or 0.5 if the model had no training examples. Duplicate rows are
    preserved, and empty input gives empty output.
    """
    log_odds = _log_odds(
        documents.sparkSession,
        model,
        without_words=-np.inf if len(model.tokens) else 0.0,
    )
    return documents.withColumn("score", 1 / (1 + F.exp(-log_odds)))


def _log_odds(
    spark: SparkSession, model: ToxicityModel, without_words: float
) -> Column:
    broadcast_model = spark.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        local_model = ToxicityModel(**broadcast_model.value)
        non_toxic, toxic = np.concatenate(
            [
                local_model.log_likelihoods(texts[part])
                for part in batches.iter_slices(texts)
            ]
        ).T
        log_odds = local_model.intercept + local_model.slope * np.arcsinh(
            (toxic - non_toxic) / _RATIO_SCALE
        )
        return pa.array(np.where(non_toxic < 0, log_odds, without_words))

    return toxicity(text_or_empty())


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 32-bit hashes of each word's stems and of the full word, and the token count per text."""
    data, offsets = batches.to_byte_buffer(pc.utf8_lower(texts))
    in_word = (
        batches.between(data, "a", "z")
        | batches.between(data, "0", "9")
        | (data >= 0x80)
    )
    starts, ends, word_counts = batches.find_runs(in_word, offsets)
    prefix_ends, stem_ends = starts, []
    for num_chars in range(1, max(_STEM_LENGTHS) + 1):
        prefix_ends = np.minimum(
            prefix_ends + _UTF8_CHAR_LENGTHS.take(data.take(prefix_ends, mode="clip")),
            ends,
        )
        stem_ends += [prefix_ends] if num_chars in _STEM_LENGTHS else []
    word_idx, stem_idx = np.nonzero(
        np.column_stack([*(stem_end < ends for stem_end in stem_ends), starts < ends])
    )
    tokens = batches.hash_spans(
        data, starts[word_idx], np.column_stack([*stem_ends, ends])[word_idx, stem_idx]
    )
    return tokens.astype(np.int32), np.diff(
        np.searchsorted(word_idx, batches.sizes_to_offsets(word_counts))
    )


def _previous_tokens(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the token preceding each token, or 0 at the start of a text."""
    previous = np.roll(tokens, 1)
    previous[batches.sizes_to_offsets(counts)[:-1][counts > 0]] = 0
    return previous


def _bigram_keys(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return (contexts.astype(np.int64) << 32) + tokens


def _count_bigrams(examples_df: DataFrame) -> DataFrame:
    """Return each bigram's ``total`` and ``toxic`` counts, with 64-bit sketches of its texts and preceding tokens."""

    def extract_bigrams(
        example_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            input_batch[part]
            for input_batch in example_batches
            for part in batches.iter_slices(input_batch["text"])
        ):
            tokens, counts = _tokenize(batch["text"])
            contexts = _previous_tokens(tokens, counts)
            source_rows = batch.drop_columns("text").take(
                batches.parent_indices(counts)
            )
            columns = {
                "before": _previous_tokens(contexts, counts),
                "context": contexts,
                "token": tokens,
            }
            yield pa.record_batch(
                {
                    "example": source_rows["example"],
                    "label": source_rows["label"],
                    **columns,
                }
            )

    return (
        examples_df.mapInArrow(
            extract_bigrams,
            "example long, label int, before int, context int, token int",
        )
        .groupBy("context", "token")
        .agg(
            F.count("*").alias("total"),
            F.sum("label").alias("toxic"),
            F.expr("bit_or(shiftleft(1L, int(example & 63))) AS texts"),
            F.expr("bit_or(shiftleft(1L, before & 63)) AS settings"),
        )
    )


def _collect_counts(bigrams_df: DataFrame) -> list[list[np.ndarray]]:
    """Collect the counts by token, by context and by repeated bigram, each as NumPy columns sorted by key."""
    continuation_exprs = [
        "count(*)",
        "count_if(toxic > 0)",
        "count_if(toxic < total)",
        "bit_count(bit_or(texts))",
    ]
    support = F.least(F.bit_count("texts"), F.bit_count("settings"))
    count_dfs = {
        ("token",): bigrams_df.groupBy("token").agg(*map(F.expr, continuation_exprs)),
        ("context",): bigrams_df.groupBy("context").sum("total", "toxic"),
        ("context", "token"): bigrams_df.where("total > 1").select(
            "context", "token", "total", "toxic", support
        ),
    }
    sorted_tables = (
        df.toArrow().sort_by([(key, "ascending") for key in keys])
        for keys, df in count_dfs.items()
    )
    return [[column.to_numpy() for column in table.columns] for table in sorted_tables]


def _estimate_model(
    by_token: list[np.ndarray],
    by_context: list[np.ndarray],
    by_bigram: list[np.ndarray],
) -> ToxicityModel:
    """Estimate both class models from counts. Bigrams seen only once are fully discounted.

    ``support`` estimates an n-gram's independent occurrences, excluding repeats within a text and copied passages.
    """
    tokens, continuation_counts, toxic_counts, non_toxic_counts, text_counts = by_token
    prior = (toxic_counts.sum() + 1) / (toxic_counts.sum() + non_toxic_counts.sum() + 2)
    support = np.minimum(continuation_counts, text_counts)
    polarities = _posterior_polarities(
        toxic_counts / (toxic_counts + non_toxic_counts),
        support,
        np.full(len(tokens), _logit(prior)),
    )
    smoothed_counts = np.append(continuation_counts - _DISCOUNT, 0) + _DISCOUNT * max(
        len(tokens), 1
    ) / (len(tokens) + 1)
    continuation = smoothed_counts[:, None] * _class_rates(
        np.append(polarities, 0), prior
    )

    contexts, context_total, context_toxic = by_context
    bigram_contexts, bigram_tokens, total, toxic, support = by_bigram
    context_idx = np.searchsorted(contexts, bigram_contexts)
    base_polarities = polarities[np.searchsorted(tokens, bigram_tokens)]
    base_log_odds = (
        _logit((context_toxic + prior) / (context_total + 1))[context_idx]
        + base_polarities
    )
    direct = (total - _DISCOUNT)[:, None] * _class_rates(
        base_polarities + _posterior_polarities(toxic / total, support, base_log_odds),
        prior,
    )
    backoff_mass = (
        context_total - np.bincount(context_idx, total - _DISCOUNT, len(contexts))
    )[:, None]
    total_mass = backoff_mass + np.column_stack(
        [np.bincount(context_idx, column, len(contexts)) for column in direct.T]
    )
    return ToxicityModel(
        pd.Index(tokens),
        (continuation / continuation.sum(axis=0)).astype(np.float32),
        pd.Index(contexts),
        np.vstack([backoff_mass / total_mass, [1, 1]], dtype=np.float32),
        pd.Index(_bigram_keys(bigram_contexts, bigram_tokens)),
        np.vstack([direct / total_mass[context_idx], [0, 0]], dtype=np.float32),
    )


def _posterior_polarities(
    toxic_fraction: np.ndarray, support: np.ndarray, base_log_odds: np.ndarray
) -> np.ndarray:
    """Return each n-gram's posterior mean polarity, given its toxic fraction and its log-odds at zero polarity."""
    log_odds = base_log_odds.astype(np.float32)[:, None] + _POLARITIES.astype(
        np.float32
    )
    log_likelihood = support[:, None] * (
        toxic_fraction[:, None] * log_odds - np.logaddexp(0, log_odds)
    )
    weights = _POLARITY_PRIOR * np.exp(
        log_likelihood - log_likelihood.max(axis=1, keepdims=True)
    )
    mean = weights @ _POLARITIES / weights.sum(axis=1)
    return np.where(np.abs(mean) < _MIN_POLARITY, 0, mean)


def _class_rates(polarities: np.ndarray, prior: float) -> np.ndarray:
    """Return the non-toxic and toxic rates of n-grams with these polarities, relative to their overall rate."""
    log_odds = _logit(prior) + polarities
    return np.column_stack(
        [sigmoid(-log_odds) / (1 - prior), sigmoid(log_odds) / prior]
    )


def _logit(probability: float | np.ndarray) -> float | np.ndarray:
    return np.log(probability / (1 - probability))


def _fit_platt_scaling(ratios: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept of a logistic fit to smoothed labels. The slope is clamped to at least 1."""
    num_toxic = labels.sum()
    num_non_toxic = len(labels) - labels.sum()
    weights = np.array([1.0, _logit((num_toxic + 1) / (len(labels) + 2))])
    if num_toxic and num_non_toxic and ratios.std():
        targets = np.where(
            labels == 1, (num_toxic + 1) / (num_toxic + 2), 1 / (num_non_toxic + 2)
        )
        features = np.column_stack([ratios, np.ones(len(ratios))])
        # The curvature of the logistic loss is at most 1/4, so these steps never overshoot.
        step = 4 * np.linalg.pinv(features)
        for _ in range(2000):
            weights += step @ (targets - sigmoid(features @ weights))
    return max(float(weights[0]), 1.0), float(weights[1])
