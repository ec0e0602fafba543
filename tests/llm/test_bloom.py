"""Test that Bloom filters have no false negatives, yield few false positives and do not shuffle the input."""

import pytest

from quayside.llm import bloom


def has_shuffle(df):
    return (
        "Exchange hashpartitioning"
        in df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("max_words", [8, bloom.MAX_BROADCAST_WORDS])
def test_duplicate_split_has_few_false_positives_and_no_shuffle_at_any_size_limit(
    spark, max_words
):
    digests_df = spark.range(4000).selectExpr(
        "sha2(string(least(id, 3000)), 256) AS digest"
    )
    unique_df, candidates_df = bloom.split_duplicate_candidates(
        digests_df, digests_df, max_words
    )
    assert 1000 <= candidates_df.count() < 1060
    assert unique_df.count() + candidates_df.count() == 4000
    assert not has_shuffle(unique_df) and not has_shuffle(candidates_df)


@pytest.mark.parametrize(
    ("max_words", "least_cleared"), [(1, 0), (100, 0.85), (1000, 0.98)]
)
def test_saturated_filter_has_more_false_positives_but_no_false_negatives(
    spark, max_words, least_cleared
):
    cleared_df, candidates_df = bloom.split_by_members(
        spark.range(11_200), spark.range(1200), max_words
    )
    assert candidates_df.filter("id < 1200").count() == 1200
    assert (
        cleared_df.count() == 11_200 - candidates_df.count() >= least_cleared * 10_000
    )


def test_empty_filter_matches_no_rows(spark):
    assert (
        bloom.split_by_members(spark.range(100), spark.range(0)).cleared.count() == 100
    )
