"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pytest

from quayside.llm import jaccard_join, queries
from quayside.llm.prefix_signatures import compute_signatures
from tests.llm.corpora import to_multiset, corpus, make_edge_case_rows, generate_text


def shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_jaccard_join(rows, shingle_size=5, threshold_percent=75):
    shingle_sets, labels = [shingles(text, shingle_size) for _, text in rows], list(
        range(len(rows))
    )
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), shingle_set, label in zip(rows, shingle_sets, labels, strict=True):
        member_ids = [
            row[0]
            for row, other_label in zip(rows, labels, strict=True)
            if other_label == label and row[0] is not None
        ]
        yield doc_id, len(shingle_set), min(member_ids, default=None)


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(1, 2)
        ).split()
    return " ".join(words)


def generate_near_duplicates(rng):
    """Generate near duplicates around the threshold, a chain of revisions, and texts that share only a passage."""
    base = generate_text(rng, 120)
    passage = generate_text(rng, 80)
    revisions = [generate_text(rng, 150)]
    for _ in range(25):
        revisions.append(apply_random_edits(rng, revisions[-1], 3))
    near_duplicates = [
        apply_random_edits(rng, base, rng.randrange(6)) for _ in range(120)
    ]
    shared_passage_texts = [
        f"{passage} {generate_text(rng, rng.randrange(8, 30))}" for _ in range(40)
    ]
    boundary_cases = [
        "a b c d e f g",
        "A B C D E F G H",
        "p q r s t u",
        "p q r s t u v",
        "x y",
        "X\ty",
        "É",
        "é",
    ]
    return [
        *near_duplicates,
        *revisions,
        *shared_passage_texts,
        *boundary_cases,
        *[base] * 20,
    ]


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(3, 10), Fraction(1)])
def test_similar_sets_share_a_signature_within_size_bounds(threshold):
    rng = np.random.default_rng(0)
    for _ in range(300):
        union_size = int(rng.integers(1, 200))
        tokens = rng.integers(0, 2**63, union_size, dtype=np.uint64)
        levels = np.sort(rng.integers(rng.integers(1, 14), 14, union_size))
        # Tokens unique to one set tend to come first, which is the worst case for prefix filtering.
        unshared_indices = np.argsort(np.arange(union_size) * rng.random(union_size))[
            : int(union_size * (1 - threshold))
        ]
        split = rng.integers(len(unshared_indices) + 1)
        index_sets = [
            np.delete(np.arange(union_size), excluded)
            for excluded in (unshared_indices[:split], unshared_indices[split:])
        ]
        left, right = (
            dict(
                zip(
                    *compute_signatures(
                        len(indices),
                        tokens[indices],
                        levels[indices],
                        threshold,
                        (64, 1024),
                    ),
                    strict=True,
                )
            )
            for indices in index_sets
        )
        assert any(
            left[key] >= len(index_sets[1]) and right[key] >= len(index_sets[0])
            for key in left.keys() & right.keys()
        )


def test_signature_count_is_linear_for_frequent_tokens():
    tokens = np.random.default_rng(1).integers(0, 2**63, 200_000, dtype=np.uint64)
    signatures, _ = compute_signatures(
        len(tokens), tokens, np.full(len(tokens), 20), Fraction(3, 4), (64, 1024)
    )
    assert len(signatures) < 3 * len(tokens) and not np.isin(signatures, tokens).any()


def test_groups_match_brute_force(spark):
    rng = random.Random(7)
    long_text = generate_text(rng, 30_000)
    rows = make_edge_case_rows(
        [
            *generate_near_duplicates(rng),
            long_text,
            apply_random_edits(rng, long_text, 200),
        ]
    )
    assert to_multiset(
        jaccard_join.find_near_duplicate_groups(corpus(spark, rows))
    ) == to_multiset(brute_force_jaccard_join(rows))


def test_no_matches_missed_with_token_combinations_extra_pivots_and_small_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_SETS_PER_PACK", 4)
    rng = random.Random(8)
    rows = list(
        enumerate(
            generate_text(rng, rng.randint(12, 30), vocabulary=42) for _ in range(150)
        )
    )
    actual = jaccard_join.find_near_duplicate_groups(
        corpus(spark, rows), words=1, threshold=0.5, class_limits=(16, 64)
    )
    expected = list(brute_force_jaccard_join(rows, 1, 50))
    assert to_multiset(actual) == to_multiset(expected)
    assert 20 < len({component for *_, component in expected}) < 140


def test_deduplication_keeps_one_full_row_per_group(spark):
    text = generate_text(random.Random(9), 100)
    rows = [
        (3, text),
        (2, text + " x"),
        (2, text + " x"),
        (None, text + " y"),
        (4, None),
        (5, ""),
        (None, "alone"),
    ]
    documents = corpus(spark, rows)
    deduplicated_df = jaccard_join.drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert to_multiset(row[:2] for row in deduplicated_df.collect()) == to_multiset(
        [rows[1], *rows[4:]]
    )


def test_deduplication_keeps_bloom_filter_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        jaccard_join,
        "split_by_members",
        partial(jaccard_join.split_by_members, max_words=1),
    )
    rng = random.Random(10)
    rows = list(enumerate(generate_text(rng, 30) for _ in range(20)))
    duplicates = [(100 + i, rows[0][1]) for i in range(200)]
    deduplicated_df = jaccard_join.drop_near_duplicates(
        corpus(spark, [*rows, rows[5], *duplicates])
    )
    assert to_multiset(row[:2] for row in deduplicated_df.collect()) == to_multiset(
        rows
    )


def test_sample_corpus_groups_match_brute_force(spark, sample_root):
    sample_dir = str(sample_root / "sf0.001")
    rows = queries.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    assert to_multiset(queries.near_duplicate_groups(spark, sample_dir)) == to_multiset(
        brute_force_jaccard_join(rows)
    )


def test_empty_input_returns_empty_result(spark):
    assert jaccard_join.find_near_duplicate_groups(corpus(spark, [])).isEmpty()
