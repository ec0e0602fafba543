"""Test fingerprint differences decoded by peeling against exact set differences."""

import random

import xxhash
from pyspark.sql import functions as F

from quayside.llm import fingerprints
from quayside.runtime import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, has_python_stage


def digests(text):
    lines = {line.strip() for line in (text or "").encode().split(b"\n")} - {b""}
    return {
        int.from_bytes(xxhash.xxh64_digest(line, seed=42), signed=True)
        for line in lines
    }


def numbered(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_compare_versions_recovers_exact_paragraph_differences(spark):
    rng = random.Random(6)
    pairs = [
        tuple(numbered(rng.choices(range(size), k=size)) for _ in range(2))
        for size in range(0, 240, 3)
    ]
    pairs += [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS]
    pairs += [
        (numbered(range(20_000)), numbered(range(3, 20_002))),
        (numbered(range(9000)), "b\r\n a \n\nb"),
    ]
    versions_df = create_small_df(spark, pairs, "new string, old string").selectExpr(
        "*", "1 AS row", "2 AS difference"
    )
    result_df = fingerprints.compare_versions(versions_df, "new", "old")
    assert not has_python_stage(result_df)
    actual = result_df.collect()
    assert len(actual) == len(pairs)
    for row in actual:
        before, after = digests(row.new), digests(row.old)
        assert (row.difference.removed, row.difference.added) == (
            sorted(before - after),
            sorted(after - before),
        )
        assert row.difference.likeness == (
            len(before & after) / len(before | after) if before | after else 1
        )
        assert (row.old_fingerprint == row.new_fingerprint) == (before == after)
        assert len(row.old_fingerprint) < 2200
    assert (
        actual[-2].difference.width
        == fingerprints.DEFAULT_WIDTH
        < 3000
        < actual[-1].difference.width
    )


def test_small_differences_are_decoded_from_fingerprints_alone(spark):
    old_fingerprint = fingerprints.fingerprint(F.lit(numbered(range(100))))
    versions_df = corpus(
        spark, [(1, numbered(range(1, 100))), (2, numbered(range(90, 200))), (3, None)]
    )
    new_fingerprint = F.when(
        F.col("text").isNotNull(), fingerprints.fingerprint(F.col("text"))
    )
    result_df = versions_df.select(
        "doc_id", fingerprints.difference(old_fingerprint, new_fingerprint).likeness
    )
    assert dict(result_df.collect()) == {1: 0.99, 2: None, 3: None}


def test_empty_input_returns_empty_result(spark):
    assert fingerprints.compare_versions(corpus(spark, []), "text", "row").isEmpty()
