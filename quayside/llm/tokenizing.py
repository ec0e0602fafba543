"""Encode batches of texts with a cache, so that each distinct word is tokenised only once."""

from __future__ import annotations

import string
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from quayside.llm.batches import (
    between,
    to_binary_array,
    is_space,
    to_list_array,
    ascii_lower,
    iter_slices,
    to_byte_buffer,
)

Tool = TypeVar("Tool")

_SLICE_BYTES = 4 << 20
_CACHE_BYTES = 16 << 20

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

_PROBE_TEXT = "It's  one.\nTwo, three!\n\n\tFour's 5;six"


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def broadcast_tokenizer(
    spark: SparkSession, tokenizer_file: str, build: Callable[[str], Tool]
) -> Callable[[], Tool]:
    """Broadcast a tokenizer file and return a getter for tasks that lazily calls ``build`` on its contents."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def get_or_build() -> Tool:
        # Python workers reuse broadcast values across tasks, so storing the result there caches it per worker.
        if "tool" not in broadcast.value:
            broadcast.value["tool"] = build(broadcast.value["definition"])
        return broadcast.value["tool"]

    return get_or_build


def _release_memory() -> None:
    """Release freed pages to the OS. The Arrow and libc allocators would otherwise keep a worker at peak memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


class ChunkedEncoder:
    """Splits texts into chunks at word boundaries and stores each chunk's token ids in a bounded cache."""

    def __init__(
        self, tokenizer: Tokenizer, encode_chunks: Callable[[list[str]], pa.ListArray]
    ):
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._marks = np.isin(
            np.arange(256),
            [
                ord(char)
                for char in set(string.punctuation) - set("".join(added_tokens))
            ],
        )
        self._encode_chunks = encode_chunks
        self._chunks = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        probe = " ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
        if (
            self.encode(pa.array([probe]))[0].as_py()
            != tokenizer.encode(probe, add_special_tokens=False).ids
        ):
            raise ValueError(
                "this tokenizer forms tokens across word ends, which is not supported"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        parts = [
            self._encode_slice(texts[part]) for part in iter_slices(texts, _SLICE_BYTES)
        ]
        return pa.chunked_array(parts, self._ids.type).combine_chunks()

    def _encode_slice(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffer(texts)
        boundaries = self._cuts(data, offsets)
        dict_encoded = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        _release_memory()
        return to_list_array(
            ids.values,
            np.diff(ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]),
        )

    def _ids_of(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct chunks, encoding any cache misses.

        Cached entries are looked up in ``chunks``, rather than the reverse, so the cache needs no hash table.
        """
        positions = pc.index_in(self._chunks, chunks)
        hit_idx = positions.drop_null().to_numpy()
        miss_idx = np.setdiff1d(np.arange(len(chunks)), hit_idx, assume_unique=True)
        new_chunks = chunks.take(miss_idx)
        new_ids = [
            self._encode_chunks(
                [
                    chunk.decode(errors="replace")
                    for chunk in new_chunks[part].to_pylist()
                ]
            )
            for part in iter_slices(new_chunks, 1 << 15)
        ]
        ids = pa.concat_arrays([self._ids.filter(positions.is_valid()), *new_ids])
        self._remember(new_chunks, new_ids)
        return ids.take(np.argsort(np.concatenate([hit_idx, miss_idx])))

    def _remember(self, chunks: pa.Array, ids: list[pa.ListArray]) -> None:
        self._chunks = pa.concat_arrays([self._chunks, chunks])
        self._ids = pa.concat_arrays([self._ids, *ids])
        if self._chunks.nbytes > _CACHE_BYTES:
            # Frequent chunks tend to appear early, so evict the newest entries when the cache is full.
            num_retained = np.searchsorted(
                to_byte_buffer(self._chunks)[1][1:], _CACHE_BYTES // 3
            )
            self._chunks, self._ids = (
                self._chunks[:num_retained],
                self._ids[:num_retained],
            )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of chunk boundaries.

        Texts are split where whitespace begins, punctuation follows a letter, or a letter follows a single newline.
        """
        letter_mask = between(ascii_lower(data), "a", "z")
        space_mask = is_space(data)
        boundary_mask = np.zeros(len(data) + 1, bool)
        boundary_mask[1:-1] = space_mask[1:] & (data[:-1] > ord(" "))
        for byte in _UNICODE_SPACE_BYTES:
            boundary_mask[2:-1] &= data[:-2] != byte
        boundary_mask[1:-1] |= (
            boundary_mask[:-2] & (data[:-1] == ord("\n")) & letter_mask[1:]
        )
        word_ends = 1 + np.flatnonzero(
            letter_mask[:-1] & ~letter_mask[1:] & ~space_mask[1:]
        )
        boundary_mask[word_ends[self._marks[data[word_ends]]]] = True
        boundary_mask[offsets] = True
        return np.flatnonzero(boundary_mask)


def library_encoder(definition: str) -> ChunkedEncoder:
    """Build an encoder that uses the ``tokenizers`` library to encode uncached chunks."""
    tokenizer = load_tokenizer(definition)

    def encode_chunks(chunks: list[str]) -> pa.ListArray:
        encoding = tokenizer.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(chunks)
        )
        return to_list_array(np.array(encoding.ids, np.int32), sizes)

    return ChunkedEncoder(tokenizer, encode_chunks)
