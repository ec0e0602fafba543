"""Byte-pair encoding (BPE) by dynamic programming over prefixes, and the matching decoder.

A token sequence is a valid encoding if and only if every adjacent pair is the encoding of its own text. Each prefix
of a word therefore has exactly one possible last token: the Aho-Corasick match ending at that position that is
compatible with the last token of the preceding prefix. Merges are never replayed, so encoding takes linear time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import to_list_array, sizes_to_offsets, iter_slices
from quayside.llm.frames import wrap_input_columns, restore_input_columns, text_or_empty
from quayside.llm.tokenizing import ChunkedEncoder, load_tokenizer, broadcast_tokenizer

# Code point offset for end-of-word symbols, chosen so they do not collide with the byte-level alphabet.
_WORD_END = 0x400
_PAIR_CACHE_SIZE = 1 << 18
_SLICE_SIZE = 3 << 20


def encode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace ``ids`` with the token ids of the full ``text``, using a byte-level BPE ``tokenizers`` file.

    Special tokens are not added, but are recognised when they appear in the text. Null or empty text yields no ids.
    Rows are processed independently, so duplicates are preserved and empty input gives empty output.
    """
    get_encoder = broadcast_tokenizer(
        documents.sparkSession, tokenizer_file, _build_prefix_encoder
    )
    encode_udf = _sliced_arrow_udf(
        lambda texts: get_encoder().encode(texts), "array<int>"
    )
    return documents.withColumn("ids", encode_udf(text_or_empty()))


def decode(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace ``decoded`` with the text decoded from ``ids``, including special tokens.

    A byte-level decoder restores the original bytes; if the tokenizer has no decoder, tokens are joined with spaces.
    A null list is treated as empty, and null or unknown ids are skipped.
    """
    get_table = broadcast_tokenizer(
        encoded_df.sparkSession, tokenizer_file, _build_decode_table
    )
    return encoded_df.withColumn(
        "decoded",
        _sliced_arrow_udf(lambda ids: _decode(ids, *get_table()), "string")("ids"),
    )


def encode_and_decode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single Python UDF."""
    get_encoder = broadcast_tokenizer(
        documents.sparkSession, tokenizer_file, _build_prefix_encoder
    )
    get_table = broadcast_tokenizer(
        documents.sparkSession, tokenizer_file, _build_decode_table
    )

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = get_encoder().encode(texts)
        return pa.StructArray.from_arrays(
            [ids, _decode(ids, *get_table())], ["ids", "decoded"]
        )

    round_trip_udf = _sliced_arrow_udf(
        round_trip, "struct<ids: array<int>, decoded: string>"
    )
    result_df = wrap_input_columns(documents).withColumn("both", round_trip_udf("text"))
    return restore_input_columns(
        result_df, {"ids": F.col("both.ids"), "decoded": F.col("both.decoded")}
    )


def _sliced_arrow_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that yields its output in slices, since the output is several times larger than the input."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch, _SLICE_SIZE):
                yield func(batch[batch_slice])

    return F.arrow_udf(apply, return_type)


def _decode(ids: pa.Array, token_bytes: pa.Array, separator: bytes) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    in_vocab = (flat_ids >= 0) & (flat_ids < len(token_bytes))
    sizes = np.diff(
        sizes_to_offsets(in_vocab)[
            sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
    )
    joined = pc.binary_join(
        to_list_array(token_bytes.take(flat_ids[in_vocab]), sizes), separator
    )
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )


class PrefixEncoder:
    """Word-level BPE encoder built from a vocabulary and its merges in training order."""

    def __init__(
        self, vocabulary: dict[str, int], merges: list[list[str]], suffix: str
    ):
        self._marks_ends = bool(suffix)
        self._never = len(merges)
        self._merge_ranks: dict[tuple[int, int], int] = {}
        id_to_text = {
            token_id: token for token, token_id in vocabulary.items() if len(token) == 1
        }
        if suffix:
            id_to_text |= {
                vocabulary[char + suffix]: chr(ord(char) + _WORD_END)
                for char in id_to_text.values()
            }
        self._origins = {token_id: (-1, token_id, token_id) for token_id in id_to_text}
        missing_ids: set[int] = set()
        for rank, (first, second) in enumerate(merges):
            left, right, token_id = (
                vocabulary[first],
                vocabulary[second],
                vocabulary[first + second],
            )
            if left not in id_to_text or right not in id_to_text:
                missing_ids |= {left, right} - id_to_text.keys()
            elif self._stay_apart(left, right, rank):
                id_to_text[token_id] = id_to_text[left] + id_to_text[right]
                self._merge_ranks[left, right], self._origins[token_id] = rank, (
                    rank,
                    left,
                    right,
                )
        if missing_ids & id_to_text.keys():
            raise ValueError("a merge uses a token that only a later merge forms")
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(
            lambda left, right: self._stay_apart(left, right, self._never)
        )
        self._automaton = ahocorasick.Automaton()
        for token_id, token_text in id_to_text.items():
            self._automaton.add_word(token_text, (token_id, len(token_text)))
        self._automaton.make_automaton()

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Check that no earlier merge crosses the boundary of two tokens by undoing their merges, latest first."""
        while self._merge_ranks.get((left, right), self._never) >= rank_limit:
            (left_rank, _, left_end), (right_rank, right_start, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_end
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_start
            else:
                return True
        return False

    def encode(self, word: str) -> list[int]:
        """Return the token ids of a non-empty word in the byte-level alphabet."""
        if self._marks_ends:
            word = word[:-1] + chr(ord(word[-1]) + _WORD_END)
        backpointers: list[tuple[int, int] | None] = [None] * len(word)
        for end, (token_id, length) in self._automaton.iter(word):
            if backpointers[end] is None and (
                length > end
                or self._compatible(backpointers[end - length][0], token_id)
            ):
                backpointers[end] = token_id, end - length
        ids, end = [], len(word) - 1
        while end >= 0:
            token_id, end = backpointers[end]
            ids.append(token_id)
        return ids[::-1]


def _build_prefix_encoder(definition: str) -> ChunkedEncoder:
    """Build an encoder that applies the tokenizer's normaliser and pre-tokenizer, then a ``PrefixEncoder``."""
    tokenizer = load_tokenizer(definition)
    model = json.loads(tokenizer.to_str())["model"]
    if (
        model["type"] != "BPE"
        or model["dropout"]
        or model["continuing_subword_prefix"]
        or model["ignore_merges"]
    ):
        raise ValueError("only plain BPE models are supported")
    word_encoder = PrefixEncoder(
        model["vocab"], model["merges"], model["end_of_word_suffix"] or ""
    )
    added_tokens = {
        token.content: token_id
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    added_pattern = re.compile(
        f"({'|'.join(map(re.escape, sorted(added_tokens, key=len, reverse=True))) or '(?!)'})"
    )
    normalize = (
        tokenizer.normalizer.normalize_str if tokenizer.normalizer is not None else str
    )
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str

    def encode_chunk(chunk: str) -> list[int]:
        ids = []
        for part in added_pattern.split(chunk):
            if part in added_tokens:
                ids.append(added_tokens[part])
            else:
                for word, _ in pre_tokenize(normalize(part)):
                    ids += word_encoder.encode(word)
        return ids

    return ChunkedEncoder(
        tokenizer,
        lambda chunks: pa.array(list(map(encode_chunk, chunks)), pa.list_(pa.int32())),
    )


def _build_decode_table(definition: str) -> tuple[pa.Array, bytes]:
    """Return the lookup table from token id to bytes, and the separator to insert between tokens."""
    tokenizer = load_tokenizer(definition)
    decoder = json.loads(definition)["decoder"]
    tokens = [
        tokenizer.id_to_token(token_id)
        for token_id in range(tokenizer.get_vocab_size())
    ]
    if decoder is None:
        return pa.array(tokens, pa.binary()), b" "
    if decoder["type"] != "ByteLevel":
        raise ValueError(f"the decoder {decoder['type']} is not supported")
    # The byte-level alphabet maps visible Latin-1 characters to themselves and all other bytes to U+0100 onwards.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_map = dict(enumerate(remapped_bytes, 256))
    added_tokens = tokenizer.get_added_tokens_decoder()
    decoded = [
        token if i in added_tokens else token.translate(byte_map).encode("latin-1")
        for i, token in enumerate(tokens)
    ]
    return pa.array(decoded, pa.binary()), b""
