"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of string collections.

Implements the algorithm of Bauer, Cox and Rosone with the longest common prefix (LCP) update of Cox, Garofalo, Rosone
and Sciortino. Step t inserts each string's suffix of length t, adding one symbol per string. Partial BWTs are stored
in a file that each pass reads and writes sequentially, so only one collection's BWT is in memory at a time. Each pass
runs several steps because opening a file on shared storage is expensive.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from quayside.llm.batches import sizes_to_offsets

_END_MARKER = 0
_COLUMNS_PER_PASS = 32


class StringCollection:
    """Non-empty strings of unsigned symbols, with the sort key of each string's longest suffix inserted so far."""

    def __init__(self, strings: pa.ListArray):
        values = strings.flatten().to_numpy()
        self.offsets = sizes_to_offsets(strings.value_lengths().to_numpy())
        self.greatest = int(values.max()) + 1
        self.symbols = values.astype(np.min_scalar_type(self.greatest)) + 1
        self.longest = int(np.diff(self.offsets).max())
        self.prefix_type = np.min_scalar_type(self.longest + 1)
        self.count = self.size = len(strings)
        self.row_bits = (self.count + len(values)).bit_length()
        self.row_mask = (1 << self.row_bits) - 1
        self.key_type = (
            np.uint32 if self.greatest << self.row_bits < 2**32 else np.int64
        )
        last_symbols, _ = self.first_column()
        self.growing = last_symbols.argsort(kind="stable")
        self.newest = self._keys(last_symbols[self.growing], self.growing)

    def first_column(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the BWT and LCP array of the empty suffixes. The LCP array always ends with a padding entry."""
        return self.symbols[self.offsets[1:] - 1], np.zeros(
            self.count + 1, self.prefix_type
        )

    def insert_columns(
        self, bwt: np.ndarray, lcp: np.ndarray, lengths: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert the suffixes of each length in ``lengths``, given the BWT and LCP array of all shorter suffixes.

        During insertion the BWT is stored as sorted ``keys``, each packing a symbol and its row into one integer.
        Insertion preserves the order of existing rows, so the keys are sorted once here rather than per column.
        """
        if not len(self.growing):
            return bwt, lcp
        order = bwt.argsort(kind="stable")
        keys = self._keys(bwt.take(order), order)
        # Reuse scratch buffers across columns: allocating arrays of this size costs more than processing them.
        capacity = self.size + len(self.growing) * len(lengths)
        key_buffers = np.empty((2, capacity), self.key_type)
        row_buffer = np.empty(capacity, np.intp)
        for length in lengths:
            if len(self.growing):
                keys, lcp = self._insert_column(
                    keys, lcp, length, key_buffers[length % 2], row_buffer
                )
        new_bwt = np.empty(self.size, bwt.dtype)
        new_bwt[keys & self.row_mask] = keys >> self.row_bits
        return new_bwt, lcp

    def _insert_column(
        self,
        keys: np.ndarray,
        lcp: np.ndarray,
        length: int,
        key_buffer: np.ndarray,
        row_buffer: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        # Last-to-first (LF) mapping: prepending a suffix's BWT symbol moves the suffix to the rank of that symbol.
        string_ids = self.growing
        ranks = keys.searchsorted(self.newest)
        rows = ranks + len(string_ids)
        prev_positions = self.offsets[string_ids + 1] - length - 1
        is_active = prev_positions >= self.offsets[string_ids]

        self.size += len(string_ids)
        is_existing = np.ones(self.size + 1, bool)
        is_existing[rows] = False
        new_lcp = np.empty(self.size + 1, lcp.dtype)
        new_lcp[is_existing] = lcp
        changed = np.concatenate([ranks, np.minimum(ranks + 1, len(keys) - 1)])
        new_lcp[changed + len(string_ids)] = self._extended_prefixes(
            lcp, keys[changed - 1], keys[changed]
        )

        # Shift each existing row by the number of rows inserted before it.
        insert_counts = np.arange(len(string_ids) + 1)
        boundaries = np.concatenate([[0], rows - insert_counts[:-1], [len(keys)]])
        shifts = insert_counts.astype(keys.dtype).repeat(
            boundaries[1:] - boundaries[:-1]
        )
        old_rows = np.bitwise_and(keys, self.row_mask, out=row_buffer[: len(keys)])
        keys += shifts.take(old_rows, out=key_buffer[: len(keys)], mode="clip")

        inserted_keys = self._keys(
            np.where(is_active, self.symbols[prev_positions], _END_MARKER), rows
        )
        order = inserted_keys.argsort()
        inserted_keys = inserted_keys[order]
        is_active = is_active[order]
        insert_positions = keys.searchsorted(inserted_keys) + insert_counts[:-1]
        is_existing[rows] = True
        is_existing[insert_positions] = False
        merged_keys = key_buffer[: self.size]
        merged_keys[is_existing[:-1]], merged_keys[insert_positions] = (
            keys,
            inserted_keys,
        )
        self.growing, self.newest = (
            string_ids[order][is_active],
            inserted_keys[is_active],
        )
        return merged_keys, new_lcp

    def _keys(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return symbols.astype(self.key_type) << self.row_bits | rows.astype(
            self.key_type
        )

    def _extended_prefixes(
        self, lcp: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the LCP of the suffixes for each pair of keys, after prepending each suffix's BWT symbol."""
        same_symbol = np.flatnonzero(((left ^ right) <= self.row_mask) & (left < right))
        left = left & self.row_mask
        right = right & self.row_mask
        # Sort descending so that the gaps between query ranges are empty and cost nothing to reduce.
        same_symbol = same_symbol[right[same_symbol].argsort()[::-1]]
        ranges = np.empty(2 * len(same_symbol), np.intp)
        ranges[::2], ranges[1::2] = left[same_symbol], right[same_symbol]
        prefix_lengths = np.zeros(len(right), lcp.dtype)
        prefix_lengths[same_symbol] = np.minimum.reduceat(lcp, ranges + 1)[::2] + 1
        return prefix_lengths

    def suffix_array(self, bwt: np.ndarray) -> np.ndarray:
        """Return the start offsets of the sorted non-empty suffixes by traversing the final BWT backwards."""
        lf_mapping = np.empty(self.size, np.int64)
        lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(self.size)
        starts = np.empty(self.size, np.int64)
        rows = np.arange(self.count)
        positions = self.offsets[1:]
        while len(rows):
            is_active = bwt[rows] != _END_MARKER
            rows = lf_mapping[rows[is_active]]
            positions = positions[is_active] - 1
            starts[rows] = positions
        return starts[self.count :]

    def read(self, source: pa.NativeFile) -> tuple[np.ndarray, np.ndarray]:
        """Read this collection's BWT and LCP array. ``source`` must be positioned at their start."""
        bwt = np.frombuffer(
            source.read(self.size * self.symbols.itemsize), self.symbols.dtype
        )
        return bwt, np.frombuffer(
            source.read((self.size + 1) * self.prefix_type.itemsize), self.prefix_type
        )


def build_suffix_arrays(
    groups: Sequence[pa.ListArray], fs: FileSystem, base_dir: str
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the suffix array and LCP array of each group's concatenated strings.

    Each LCP entry compares a suffix with its predecessor and never extends past the end of a string. Temporary files
    are written to a new subdirectory of ``base_dir``, which is deleted afterwards.
    """
    collections = [StringCollection(strings) for strings in groups]
    num_passes = -(
        -max(collection.longest for collection in collections) // _COLUMNS_PER_PASS
    )
    temp_dir = f"{base_dir}/{uuid.uuid4().hex}"
    fs.create_dir(temp_dir)
    try:
        with fs.open_output_stream(f"{temp_dir}/0") as sink:
            for collection in collections:
                sink.writelines(collection.first_column())
        for pass_index in range(num_passes):
            input_path, output_path = (
                f"{temp_dir}/{pass_index}",
                f"{temp_dir}/{pass_index + 1}",
            )
            lengths = range(
                pass_index * _COLUMNS_PER_PASS + 1,
                (pass_index + 1) * _COLUMNS_PER_PASS + 1,
            )
            with fs.open_input_stream(input_path) as source, fs.open_output_stream(
                output_path
            ) as sink:
                for collection in collections:
                    sink.writelines(
                        collection.insert_columns(*collection.read(source), lengths)
                    )
            fs.delete_file(input_path)
        with fs.open_input_stream(f"{temp_dir}/{num_passes}") as source:
            for collection in collections:
                bwt, lcp = collection.read(source)
                yield collection.suffix_array(bwt), lcp[collection.count : -1]
    finally:
        fs.delete_dir(temp_dir)
