"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorised across groups.

A suffix's rank is the number of suffixes that are smaller on the bytes compared so far. Suffixes
with equal rank form a group, and both phases split groups until none can be split further.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillmark.llm.arrays import find_runs

SHALLOW_DEPTH = 16

_DIGIT_BYTES = 8


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int, shallow_depth: int = SHALLOW_DEPTH
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array for the suffixes at `starts`, comparing their first `depth` bytes.

    Returns indices into `starts` in suffix order, and their ranks. Adjacent suffixes have equal
    rank if and only if their first `depth` bytes match. `depth` must be at least 8 and must not
    exceed the length of any suffix.
    """
    shallow_depth = max(min(shallow_depth, depth) // _DIGIT_BYTES, 1) * _DIGIT_BYTES
    ranks = _multikey_quicksort(data, starts, shallow_depth)
    if depth > shallow_depth:
        _blind_trie_sort(
            sliding_window_view(data, depth)[:, shallow_depth:], starts, ranks
        )
    order = np.argsort(ranks)
    return order, ranks[order]


def pack_digits(data: np.ndarray) -> np.ndarray:
    """Pack the eight bytes at each position into an integer that preserves lexicographic order."""
    count = max(len(data) - _DIGIT_BYTES + 1, 0)
    return np.ndarray(count, ">u8", data, strides=1).astype(np.uint64)


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, max_depth: int
) -> np.ndarray:
    """Rank suffixes by their first `max_depth` bytes, after bucketing them by the first two.

    Each pass does a three-way partition of every group around a pivot digit. Only the partition
    equal to the pivot advances to its next digit.
    """
    digits = pack_digits(data)
    ranks = np.empty(len(starts), np.int64)
    # Each group uses its last member as the pivot, so permuting the input randomises the pivots.
    active = np.random.default_rng(0).permutation(len(starts))
    cursor = starts[active]
    partition = (digits[cursor] >> 48).astype(np.int64)
    sizes = np.bincount(partition)
    partition_rank = np.cumsum(sizes) - sizes
    partition_depth = np.zeros(len(sizes), np.int64)
    while len(active):
        ranks[active] = partition_rank[partition]
        is_unsorted = (sizes > 1) & (partition_depth < max_depth)
        remaining = np.flatnonzero(is_unsorted[partition])
        active = active[remaining]
        cursor = cursor[remaining]
        group = (np.cumsum(is_unsorted) - 1)[partition[remaining]]

        digit = digits[cursor]
        pivots = np.empty(np.count_nonzero(is_unsorted), np.uint64)
        pivots[group] = digit
        pivot = pivots[group]
        partition = 3 * group + (digit >= pivot) + (digit > pivot)
        cursor += _DIGIT_BYTES * (digit == pivot)

        sizes = np.bincount(partition, minlength=3 * len(pivots))
        offsets = np.cumsum(sizes) - sizes
        partition_rank = (
            np.repeat(partition_rank[is_unsorted] - offsets[::3], 3) + offsets
        )
        partition_depth = np.repeat(partition_depth[is_unsorted], 3)
        partition_depth[1::3] += _DIGIT_BYTES
    return ranks


def _blind_trie_sort(tails: np.ndarray, starts: np.ndarray, ranks: np.ndarray) -> None:
    """Refine the ranks of tied suffixes in place by their `tails`, one trie level per pass.

    Each group is a node of a blind trie. It skips the common prefix of its suffixes and keeps only
    the offset of the first mismatch. Its children are keyed by the byte at that offset, and
    visiting them in byte order ranks the leaves from left to right.
    """
    active = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    active = active[np.argsort(ranks[active])]
    length = tails.shape[1]
    while len(active):
        nodes, sizes = find_runs(ranks[active])
        node_start = np.repeat(nodes, sizes)
        rows = tails[starts[active]]
        mismatches = rows != rows[node_start]
        prefix_lengths = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), length
        )
        skip = np.repeat(np.minimum.reduceat(prefix_lengths, nodes), sizes)

        edge = (
            256 * node_start + rows[np.arange(len(rows)), np.minimum(skip, length - 1)]
        )
        order = np.argsort(edge)
        children, sizes = find_runs(edge[order])
        active = active[order]
        ranks[active] += np.repeat(children, sizes) - node_start
        active = active[(skip < length) & np.repeat(sizes > 1, sizes)]
