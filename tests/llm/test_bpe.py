"""Test BPE encoding and decoding against the tokenizers library as a reference."""

import hashlib
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quayside.llm import bpe, queries, tokenizing
from tests.llm.corpora import (
    to_multiset,
    corpus,
    make_edge_case_rows,
    generate_text,
    get_tokenizer_path,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def generate_random_texts(count):
    rng = random.Random(4)
    fragments = [
        *"aaeeinstlhAZ'.,!=-<|>019éß漢😀̸́  　\x1f",
        *" \n\t\r  ",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(count)]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    reference = Tokenizer.from_file(get_tokenizer_path(name))
    path = get_tokenizer_path(name)
    rows = make_edge_case_rows(
        [
            *generate_random_texts(1500),
            generate_text(random.Random(1), 20_000),
            "ab" * 50_000,
        ]
    )
    actual = bpe.decode(bpe.encode(corpus(spark, rows), path), path).collect()
    assert to_multiset((row.doc_id, row.text) for row in actual) == to_multiset(rows)
    for row in actual:
        assert (
            row.ids == reference.encode(row.text or "", add_special_tokens=False).ids
        ), row.text
        assert row.decoded == reference.decode(row.ids, skip_special_tokens=False)


def test_combined_encode_and_decode_matches_separate_calls(spark):
    path = get_tokenizer_path(TOKENIZER_FILES[1])
    documents = corpus(spark, make_edge_case_rows())
    actual = bpe.encode_and_decode(documents, path)
    expected = bpe.decode(bpe.encode(documents, path), path)
    assert sorted(map(repr, actual.collect())) == sorted(map(repr, expected.collect()))


def test_full_chunk_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 3000)
    monkeypatch.setattr(tokenizing, "_SLICE_BYTES", 2000)
    reference = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILES[1]))
    rng = random.Random(2)
    texts = [generate_text(rng, 100, vocabulary=800) for _ in range(60)]
    actual = tokenizing.library_encoder(reference.to_str()).encode(pa.array(texts))
    assert actual.to_pylist() == [reference.encode(text).ids for text in texts]


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    ids_df = spark.createDataFrame(
        [(0, None), (1, [64, None, -1, 999_999, 65]), (2, [127])],
        "n int, ids array<int>",
    )
    assert to_multiset(bpe.decode(ids_df, path).select("n", "decoded")) == to_multiset(
        [(0, ""), (1, "ab"), (2, "�")]
    )


def test_token_unreachable_by_merges_is_never_emitted():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    assert bpe.PrefixEncoder(
        vocabulary, [["b", "c"], ["a", "b"], ["ab", "c"]], ""
    ).encode("abcab") == [0, 3, 4]


def test_sample_corpus_digests_match_reference_tokenizer(spark, sample_root):
    reference = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILES[0]))
    sample_dir = str(sample_root / "sf0.001")
    expected = []
    for row in queries.read_documents(spark, sample_dir).collect():
        ids = reference.encode(row.text, add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                row.doc_id,
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert to_multiset(queries.token_round_trips(spark, sample_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    path = get_tokenizer_path(TOKENIZER_FILES[0])
    assert to_multiset(
        bpe.decode(bpe.encode(corpus(spark, rows), path), path).select("decoded")
    ) == to_multiset([("",)] * len(rows))
