"""Prefix filtering with token combinations, based on Wang, Xiao, Qin, Wang, Zhang and Ishikawa (SIGMOD 2016).

Tokens are sorted from rare to frequent and grouped into frequency classes. A rare token is a signature on its own. In
class k, a signature is a combination of k tokens, which far fewer sets share. Each class is hash-partitioned and only
tokens in the same partition are combined, which keeps the number of signatures linear in the size of the set.

Two sets with no common signature share at most k - 1 tokens per partition, so every additional token in a partition is
a guaranteed mismatch. The prefix is extended until there would be more mismatches than the threshold allows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from math import ceil

import numpy as np

from quayside.llm import batches


def compute_signatures(
    size: int,
    tokens: np.ndarray,
    levels: np.ndarray,
    threshold: Fraction,
    class_limits: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's signature hashes and the reach of each.

    A signature's reach is the maximum size of a similar set for which it can be the first common signature.

    ``tokens`` is a suffix of the set's ``size`` tokens; the omitted tokens occur in no other set. A token is in class
    k + 1 if ``2 ** level`` exceeds k of the ``class_limits``.
    """
    classes = 1 + np.searchsorted(np.log2(class_limits), levels)
    # Two sets are matched using the smaller set's partition count, which leaves at most half their overlap uncounted.
    overlap_per_partition = max(1, len(class_limits) * (len(class_limits) + 1))
    min_size = ceil(threshold * size)
    min_scale, max_scale = (
        int(threshold * set_size / overlap_per_partition).bit_length()
        for set_size in (min_size, size)
    )
    signatures = [
        class_signatures
        for scale in range(min_scale, max_scale + 1)
        for class_signatures in _iter_prefix_signatures(
            tokens, classes, (1 << scale) // 2, len(tokens) - min_size
        )
    ]
    hashes, mismatches = map(np.concatenate, zip(*signatures, strict=True))
    order = np.lexsort((mismatches, hashes))
    best_indices = order[batches.run_start_mask(hashes[order])]
    max_overlap = len(tokens) - mismatches[best_indices]
    return (
        hashes[best_indices],
        max_overlap
        * (threshold.numerator + threshold.denominator)
        // threshold.numerator
        - size,
    )


def _iter_prefix_signatures(
    tokens: np.ndarray, classes: np.ndarray, num_partitions: int, max_mismatches: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the prefix signatures of each class, with the number of mismatches preceding each signature.

    For very small sets ``num_partitions`` is 0, and only single-token signatures are generated.
    """
    if not num_partitions:
        classes, num_partitions = np.ones_like(classes), 1
    partition_ids = classes * num_partitions + (tokens % num_partitions).astype(
        np.int64
    )
    partition_order = np.argsort(partition_ids, kind="stable")
    rank_in_partition = batches.local_indices(np.bincount(partition_ids))
    completes_signature = np.empty(len(tokens), bool)
    completes_signature[partition_order] = (
        rank_in_partition >= classes[partition_order] - 1
    )
    mismatches = np.cumsum(completes_signature) - completes_signature

    # Build each class-k signature from its last token, adding earlier tokens from the same partition until it has k.
    positions = np.flatnonzero(
        (completes_signature & (mismatches <= max_mismatches))[partition_order]
    )
    last_indices = partition_order[positions]
    hashes = tokens[last_indices]
    for num_tokens in range(1, classes.max() + 1):
        is_complete = classes[last_indices] == num_tokens
        yield hashes[is_complete], mismatches[last_indices[is_complete]]
        num_extensions = np.where(is_complete, 0, rank_in_partition[positions])
        positions = (
            np.repeat(positions, num_extensions)
            - 1
            - batches.local_indices(num_extensions)
        )
        last_indices = np.repeat(last_indices, num_extensions)
        hashes = batches.combine_hashes(
            np.repeat(hashes, num_extensions), tokens[partition_order[positions]]
        )
