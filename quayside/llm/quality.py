"""Text quality classifier using histogram-based gradient-boosted trees on document-level features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm import batches
from quayside.llm.examples import sample_labelled_examples, sigmoid
from quayside.llm.frames import text_or_empty

_NUM_BINS = 64
_LEARNING_RATE = 0.2
_L2_REGULARIZATION = 1.0
_MIN_SPLIT_GAIN = 1e-6


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per row of each array. Node 1 is the root, and node n has children 2n and 2n + 1."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability of each row, traversing all trees together one level at a time."""
        num_trees, num_leaves = self.leaves.shape
        rows = np.arange(len(feature_matrix))[:, None]
        trees = np.arange(num_trees)
        nodes = np.ones((len(feature_matrix), num_trees), np.int64)
        for _ in range(num_leaves.bit_length() - 1):
            nodes = 2 * nodes + (
                feature_matrix[rows, self.features[trees, nodes]]
                > self.thresholds[trees, nodes]
            )
        return sigmoid(self.base + self.leaves[trees, nodes - num_leaves].sum(axis=1))


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_bytes: int = 128 << 20,
    trees: int = 60,
    depth: int = 4,
) -> TreeEnsemble:
    """Train the classifier on a sample of the labelled documents, where label 1 means good quality.

    See ``sample_labelled_examples`` for the sample limits. The sample's features are collected to the driver, but its
    texts are not. With no training examples, the model scores every text 0.5.
    """

    @F.arrow_udf("array<double>")
    def extract_features_udf(texts: pa.Array) -> pa.Array:
        feature_matrix = extract_text_features(texts)
        return batches.to_list_array(
            feature_matrix.ravel(), np.full(len(texts), feature_matrix.shape[1])
        )

    examples = sample_labelled_examples(documents, labels, max_examples, max_bytes)
    sample = (
        examples.select(
            "example", "label", extract_features_udf("text").alias("statistics")
        )
        .toArrow()
        .sort_by("example")
    )
    if not sample.num_rows:
        return TreeEnsemble(
            0.0, np.zeros((0, 1), np.int64), np.zeros((0, 1)), np.zeros((0, 1))
        )
    feature_matrix = (
        sample["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(sample.num_rows, -1)
    )
    return fit_boosted_trees(feature_matrix, sample["label"].to_numpy(), trees, depth)


def score_quality(documents: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add or replace a quality ``score`` between 0 and 1, computed only from the row's full ``text``.

    A null text is scored as an empty string. Duplicate rows are preserved, and empty input gives empty output.
    """
    return documents.withColumn("score", _quality_score(model))


def filter_by_quality(
    documents: DataFrame, model: TreeEnsemble, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    return documents.filter(_quality_score(model) >= threshold)


def _quality_score(model: TreeEnsemble) -> Column:
    @F.arrow_udf("double")
    def predict_quality_udf(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(texts)))

    return predict_quality_udf(text_or_empty())


def fit_boosted_trees(
    feature_matrix: np.ndarray, labels: np.ndarray, trees: int, depth: int
) -> TreeEnsemble:
    """Fit boosted trees with logistic loss, growing each level by level from gradient histograms over quantile bins."""
    bin_edges = np.quantile(
        feature_matrix, np.arange(1, _NUM_BINS) / _NUM_BINS, axis=0, method="midpoint"
    ).T
    bin_edges = np.column_stack([bin_edges, np.full(len(bin_edges), np.inf)])
    bins = np.column_stack(
        [
            np.searchsorted(edges, values)
            for edges, values in zip(bin_edges, feature_matrix.T, strict=True)
        ]
    )
    num_leaves = 1 << depth
    rows = np.arange(len(labels))
    base_log_odds = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = TreeEnsemble(
        base_log_odds,
        np.zeros((trees, num_leaves), np.int64),
        np.zeros((trees, num_leaves)),
        np.zeros((trees, num_leaves)),
    )
    log_odds = np.full(len(labels), base_log_odds)
    for tree in range(trees):
        predicted = sigmoid(log_odds)
        gradients = labels - predicted
        hessians = predicted * (1 - predicted)
        nodes = np.zeros(len(labels), np.int64)
        for num_nodes in (1 << level for level in range(depth)):
            split_features, split_bins = _find_best_splits(
                bins, nodes, num_nodes, gradients, hessians
            )
            model.features[tree, num_nodes : 2 * num_nodes] = split_features
            model.thresholds[tree, num_nodes : 2 * num_nodes] = bin_edges[
                split_features, split_bins
            ]
            nodes = 2 * nodes + (bins[rows, split_features[nodes]] > split_bins[nodes])
        newton_steps = np.bincount(nodes, gradients, num_leaves) / (
            np.bincount(nodes, hessians, num_leaves) + _L2_REGULARIZATION
        )
        model.leaves[tree] = _LEARNING_RATE * newton_steps
        log_odds += model.leaves[tree, nodes]
    return model


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and last left-child bin for each node in a level. The final bin means no split."""
    num_features = bins.shape[1]
    histogram_indices = (
        (nodes[:, None] * num_features + np.arange(num_features)) * _NUM_BINS + bins
    ).ravel()
    left_grad, left_hess = (
        np.bincount(
            histogram_indices,
            np.repeat(values, num_features),
            num_nodes * num_features * _NUM_BINS,
        )
        .reshape(num_nodes, -1, _NUM_BINS)
        .cumsum(2)
        for values in (gradients, hessians)
    )
    right_grad = left_grad[..., -1:] - left_grad
    right_hess = left_hess[..., -1:] - left_hess
    gains = left_grad**2 / (left_hess + _L2_REGULARIZATION) + right_grad**2 / (
        right_hess + _L2_REGULARIZATION
    )
    gains[..., -1] += _MIN_SPLIT_GAIN
    return np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, covering size, character classes, word and line statistics, and repetition."""
    slices = list(batches.iter_slices(texts)) or [slice(0, 0)]
    return np.concatenate(
        [
            np.column_stack(list(_compute_features(texts[rows]).values()))
            for rows in slices
        ]
    )


def _compute_features(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = batches.to_byte_buffer(texts)
    byte_counts = np.diff(offsets)
    lowercased = batches.ascii_lower(data)
    is_space = batches.is_space(data)
    is_upper = batches.between(data, "A", "Z")
    is_digit = batches.between(data, "0", "9")
    is_non_ascii = data >= 0x80
    is_letter = batches.between(lowercased, "a", "z") | is_non_ascii
    is_sentence_end = (data == ord(".")) | (data == ord("?")) | (data == ord("!"))
    is_comma = data == ord(",")
    word_starts, word_ends, word_counts = batches.find_runs(~is_space, offsets)
    line_starts, line_ends, line_counts = batches.find_runs(data != ord("\n"), offsets)
    word_hashes = batches.hash_spans(lowercased, word_starts, word_ends)
    word_positions = batches.local_indices(word_counts)
    lag1_hashes, lag2_hashes = (
        np.where(word_positions >= lag, np.roll(word_hashes, lag), 0) for lag in (1, 2)
    )

    def fraction(mask: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(mask), batches.sizes_to_offsets(counts))
        ) / np.maximum(counts, 1)

    def distinct_fraction(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return batches.distinct_hashes_per_text(hashes, counts)[1] / np.maximum(
            counts, 1
        )

    return {
        "bytes": byte_counts,
        "words": word_counts,
        "lines": line_counts,
        "bytes per word": byte_counts / np.maximum(word_counts, 1),
        "words per line": word_counts / np.maximum(line_counts, 1),
        "capitals": fraction(is_upper, byte_counts),
        "digits": fraction(is_digit, byte_counts),
        "beyond ASCII": fraction(is_non_ascii, byte_counts),
        "stops": fraction(is_sentence_end, byte_counts),
        "commas": fraction(is_comma, byte_counts),
        "symbols": fraction(
            ~(is_letter | is_digit | is_space | is_sentence_end | is_comma), byte_counts
        ),
        "short words": fraction(
            is_letter[word_starts] & (word_ends - word_starts <= 3), word_counts
        ),
        "long words": fraction(word_ends - word_starts > 20, word_counts),
        "words that start with a letter": fraction(is_letter[word_starts], word_counts),
        "capitalised words": fraction(is_upper[word_starts], word_counts),
        "capitals within a sentence": fraction(
            is_upper[word_starts]
            & (word_positions > 0)
            & ~np.roll(is_sentence_end[word_ends - 1], 1),
            word_counts,
        ),
        "doubled words": fraction(word_hashes == lag1_hashes, word_counts),
        "distinct words": distinct_fraction(word_hashes, word_counts),
        "distinct word triples": distinct_fraction(
            batches.combine_hashes(
                batches.combine_hashes(lag2_hashes, lag1_hashes), word_hashes
            ),
            word_counts,
        ),
        "short lines": fraction(line_ends - line_starts < 30, line_counts),
        "finished lines": fraction(is_sentence_end[line_ends - 1], line_counts),
        "distinct lines": distinct_fraction(
            batches.hash_spans(data, line_starts, line_ends), line_counts
        ),
    }
