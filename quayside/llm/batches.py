"""Vectorised byte- and word-level operations on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 1 << 20
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_slices(texts: pa.Array, limit: int = _SLICE_BYTES) -> Iterator[slice]:
    """Return slices of whole texts (or lists) of about ``limit`` bytes (or elements), to keep working arrays small."""
    lengths = (
        texts.value_lengths()
        if pa.types.is_list(texts.type)
        else pc.binary_length(texts)
    )
    sizes = lengths.fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        run_start_mask(sizes_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def local_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``range(size)`` for each size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each index ``i`` repeated ``sizes[i]`` times."""
    return np.repeat(np.arange(len(sizes)), sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the offsets of the texts in that buffer."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Wrap the buffer of ``data`` as a binary array, split at the given byte ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return (data - np.uint8(ord(first))) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | between(data, "\t", "\r")


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """Convert the bytes A-Z to lowercase."""
    return data + between(data, "A", "Z").view(np.uint8) * np.uint8(32)


def find_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and per-text counts of the maximal runs of true ``mask`` values within each text."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def combine_hashes(prefix_hashes: np.ndarray, item_hashes: np.ndarray) -> np.ndarray:
    """Extend each sequence hash with the hash of the next item."""
    return prefix_hashes * _GOLDEN_RATIO_64 + item_hashes


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span of ``data``, reading in 8-byte blocks."""
    blocks = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    lengths = ends - starts
    hashes = combine_hashes(
        lengths.astype(np.uint64),
        mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]),
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_tail_blocks)
    block_offsets = 8 * (1 + local_indices(n_tail_blocks))
    tail_blocks = (
        blocks[starts[span_idx] + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - block_offsets, 8)]
    )
    np.add.at(
        hashes,
        span_idx,
        mix64(combine_hashes(block_offsets.astype(np.uint64), mix64(tail_blocks))),
    )
    return mix64(hashes)


def distinct_hashes_per_text(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashes in ascending order, and the distinct count per text."""
    sorted_hashes = hashes.copy()
    offsets = sizes_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        sorted_hashes[start:end].sort()
    is_first = run_start_mask(sorted_hashes)
    is_first[offsets[:-1][counts > 0]] = True
    return sorted_hashes[is_first], np.diff(sizes_to_offsets(is_first)[offsets])
