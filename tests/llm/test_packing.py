"""Compare sequence packing with the tokenizers library and a naive best-fit decreasing implementation."""

import random
import struct
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm import packing, queries, tokenizing
from tests.llm.corpora import (
    to_multiset,
    corpus,
    make_edge_case_rows,
    generate_text,
    get_tokenizer_path,
)

TOKENIZER_FILE = "byte_bpe_50k.json"


def best_fit_remaining_capacities(lengths, capacity):
    remaining = []
    for length in sorted(lengths, reverse=True):
        if not any(space >= length for space in remaining):
            remaining.append(capacity)
        remaining[
            remaining.index(min(space for space in remaining if space >= length))
        ] -= length
    return sorted(remaining)


def reference_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILE))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, end in enumerate(sorted(range(len(ids), 0, -capacity))):
            chunk = ids[max(0, end - capacity) : end]
            yield doc_id, chunk_index, end - len(chunk), len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def assert_matches_best_fit(packed_rows, capacity):
    sequence_lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert sorted(
        capacity - used for used in sequence_lengths.values()
    ) == best_fit_remaining_capacities([r.length for r in packed_rows], capacity)


@given(st.lists(st.integers(1, 20), max_size=60))
def test_histogram_plan_matches_naive_best_fit(lengths):
    layouts = packing.plan_layouts(Counter(lengths), 20)
    remaining = [
        20 - sum(length * n_chunks for length, n_chunks in layout)
        for layout, count in layouts
        for _ in range(count)
    ]
    assert sorted(remaining) == best_fit_remaining_capacities(lengths, 20)


def test_plan_size_is_bounded_for_large_counts():
    assert (
        len(
            packing.plan_layouts(
                {length: 10**12 // length for length in range(1, 1025)}, 1024
            )
        )
        < 4000
    )


@pytest.mark.parametrize("cache_bytes", [0, 300, 1 << 20])
def test_token_ids_are_independent_of_encoder_cache(monkeypatch, cache_bytes):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", cache_bytes)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILE))
    rng = random.Random(7)
    encoder = tokenizing.library_encoder(tokenizer.to_str())
    for batch_size in [3, 0, 20, 1, 20]:
        texts = [
            "",
            *(generate_text(rng, rng.randrange(40)) for _ in range(batch_size)),
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_packs_every_token_exactly_once(spark):
    rng = random.Random(5)
    rows = make_edge_case_rows(
        [
            *(generate_text(rng, rng.randrange(30)) for _ in range(80)),
            " a" * 31,
            " a" * 32,
            " a" * 63,
            *[""] * 50,
        ]
    )
    packed_df = packing.pack(
        packing.tokenize_and_split(
            corpus(spark, rows), get_tokenizer_path(TOKENIZER_FILE), 2, 32
        ),
        32,
    )
    actual = packed_df.collect()
    assert to_multiset(row[:5] for row in actual) == to_multiset(
        reference_chunks(rows, 32)
    )
    assert_matches_best_fit(actual, 32)
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    for row in (row for row in actual if row.doc_id not in (1, None)):
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        assert row.offset in sequences[row.sequence_id].offsets


def test_sample_corpus_matches_reference_chunks_and_checksums(spark, sample_root):
    data_dir = str(sample_root / "sf0.001")
    actual = queries.packed_pieces(spark, data_dir).collect()
    expected = reference_chunks(
        queries.read_documents(spark, data_dir).select("doc_id", "text").collect(), 1024
    )
    assert to_multiset(row[:5] for row in actual) == to_multiset(
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected
    )
    assert_matches_best_fit(actual, 1024)


def test_rejects_chunk_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), 8)


def test_empty_input_returns_empty_output(spark):
    assert queries.packing_manifest(corpus(spark, [])).isEmpty()
