"""Suffix arrays against sorted suffixes, and removal against counting every window."""

import hashlib
import os
import random
import re
import sys
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem

from quayside.llm import queries
from quayside.llm.collection_bwt import build_suffix_arrays
from quayside.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpora import to_multiset, corpus, make_edge_case_rows, generate_text


def brute_force_dedup(rows, window):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    seen = Counter(
        hash(data[at : at + window])
        for _, data in texts
        for at in range(len(data) - window + 1)
    )
    for doc_id, data in texts:
        gone = bytearray(len(data))
        for at in range(len(data) - window + 1):
            if seen[hash(data[at : at + window])] > 1:
                gone[at : at + window] = b"\1" * window
        runs = tuple(run.span() for run in re.finditer(b"\1+", gone))
        yield doc_id, len(data), runs, bytes(
            byte for byte, flag in zip(data, gone, strict=True) if not flag
        )


def removed(spark, rows, *settings):
    found = remove_duplicate_substrings(corpus(spark, rows), *settings).collect()
    return to_multiset(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in found
    )


def test_column_wise_construction_sorts_all_suffixes(tmp_path):
    rng = random.Random(1)
    groups = [
        [
            bytes(rng.choices(b"ab\0\xff"[: rng.randint(1, 4)], k=rng.randint(1, 70)))
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(60)
    ]
    groups.append([b"a" * 300, b"a" * 299 + b"b", b"a" * 300])
    listed = [
        pa.array(list(map(list, strings)), pa.list_(pa.uint8())) for strings in groups
    ]
    built = build_suffix_arrays(listed, LocalFileSystem(), str(tmp_path))
    for strings, (starts, lcp) in zip(groups, built, strict=True):
        placed = zip(accumulate(map(len, strings), initial=0), strings, strict=False)
        suffixes, places = zip(
            *sorted((s[at:], base + at) for base, s in placed for at in range(len(s))),
            strict=True,
        )
        assert tuple(starts) == places
        assert list(lcp[1:]) == [
            len(os.path.commonprefix(pair))
            for pair in zip(suffixes, suffixes[1:], strict=False)
        ]
    assert list(tmp_path.iterdir()) == []


def test_passages_go_to_the_byte(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 200)
    long = generate_text(rng, 40_000)
    texts = [
        f"{generate_text(rng, 70)}{passage[rng.randrange(300) :][: rng.randint(380, 900)]}é{n}"
        for n in range(30)
    ]
    texts += [
        f"<{long[:399]}>",
        f"<{long[1000:1400]}>",
        long + "|" + long[-700:],
        "é" * 201,
        "xy" * 200,
        "abc " * 900,
    ]
    rows = make_edge_case_rows(texts)
    assert removed(spark, rows) == to_multiset(brute_force_dedup(rows, 400))


@pytest.mark.parametrize("window, max_variants", [(1, 100), (14, 2)])
def test_dividing_crowded_anchors_changes_nothing(spark, window, max_variants):
    rng = random.Random(3)
    rows = make_edge_case_rows(
        ["".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(60)]
    )
    assert removed(spark, rows, window, max_variants) == to_multiset(
        brute_force_dedup(rows, window)
    )


def test_the_sample_corpus_matches_counting(spark, sample_root):
    folder = str(sample_root / "sf0.001")
    counted = brute_force_dedup(
        queries.read_documents(spark, folder).select("doc_id", "text").collect(), 400
    )
    assert to_multiset(queries.repeated_passages(spark, folder)) == to_multiset(
        (doc_id, size, size - len(kept), len(runs), hashlib.sha256(kept).hexdigest())
        for doc_id, size, runs, kept in counted
    )


def test_an_empty_table_stays_empty(spark):
    assert not removed(spark, [])


def test_a_pass_sorts_the_whole_transform_only_once(tmp_path):
    rng, sizes = random.Random(4), []
    strings = pa.array(
        [list(rng.randbytes(96)) for _ in range(20)], pa.list_(pa.uint8())
    )

    def note_sorts(frame, event, function):
        if event == "c_call" and function.__name__ in ("sort", "argsort"):
            sizes.append(getattr(function.__self__, "size", 0))

    earlier = sys.getprofile()
    sys.setprofile(note_sorts)
    try:
        list(build_suffix_arrays([strings], LocalFileSystem(), str(tmp_path)))
    finally:
        sys.setprofile(earlier)
    assert 0 < sum(size > 2 * len(strings) for size in sizes) <= 4


def test_a_shared_passage_goes_by_its_bytes_and_not_by_its_words(spark, tmp_path):
    # Made-up passages of 60 words, each shared by two texts that differ on both sides of it.
    short, long = (" ".join(f"{mark}{n:04}" for n in range(60)) for mark in "sl")
    short = short.ljust(399, "s")
    long = long.ljust(400, "l")
    texts = [f"<{short}>", f"({short})", f"<{long}>", f"({long})"]
    corpus(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert to_multiset(queries.repeated_passages(spark, str(tmp_path))) == to_multiset(
        (
            doc_id,
            len(text),
            len(text) - len(kept),
            int(kept != text),
            hashlib.sha256(kept.encode()).hexdigest(),
        )
        for doc_id, (text, kept) in enumerate(
            zip(texts, [*texts[:2], "<>", "()"], strict=True)
        )
    )
