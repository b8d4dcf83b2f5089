"""Split texts into segments so that equal strings get the same anchor regardless of position.

The anchor of a string is the minimum hash over its substrings of about half its length (a
minimizer; Roberts et al., 2004). It depends only on the string's content, and adjacent strings
usually share it, so they can be shuffled together as one segment.
"""

from typing import NamedTuple

import numpy as np

from tillmark.llm.arrays import parent_indices, concat_ranges, splitmix64
from tillmark.llm.suffix_sort import pack_digits
from tillmark.llm.texts import TextBlock

# Hashing uses several arrays of eight bytes per position. This batch size fits the CPU cache.
_POSITION_BATCH_SIZE = 1 << 15
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Runs of `n_strings` strings that share an anchor, at offset `start` in the block's data."""

    text: np.ndarray
    start: np.ndarray
    n_strings: np.ndarray
    anchor: np.ndarray


def max_strings_per_segment(length: int) -> int:
    """Return the maximum number of `length`-byte strings in one segment."""
    return length - _gram_bytes(length) + 1


def split_into_segments(block: TextBlock, length: int) -> Segments:
    """Split the texts so that every `length`-byte substring starts in exactly one segment."""
    run_starts, anchors = _find_anchor_changes(block, length)
    text_idx = np.searchsorted(block.offsets, run_starts, side="right") - 1
    run_ends = np.minimum(
        np.append(run_starts[1:], len(block.data)),
        block.offsets[text_idx + 1] - length + 1,
    )
    # The anchor never changes in periodic text, so split long runs to bound the segment size.
    max_strings = max_strings_per_segment(length)
    n_segments = -(-np.maximum(run_ends - run_starts, 0) // max_strings)
    run_idx = parent_indices(n_segments)
    starts = run_starts[run_idx] + max_strings * concat_ranges(
        np.zeros_like(n_segments), n_segments
    )
    return Segments(
        text_idx[run_idx],
        starts,
        np.minimum(run_ends[run_idx] - starts, max_strings),
        splitmix64(anchors[run_idx]),
    )


def _gram_bytes(length: int) -> int:
    return 8 * max(length // 16, 1)


def _find_anchor_changes(
    block: TextBlock, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions where a text begins or the anchor changes, and the anchor at each."""
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    prev_anchor = None
    for batch_start in range(0, len(block.data) - length + 1, _POSITION_BATCH_SIZE):
        batch_anchors = _compute_anchors(
            block.data[batch_start : batch_start + _POSITION_BATCH_SIZE + length - 1],
            length,
        )
        is_run_start = np.append(
            batch_anchors[0] != prev_anchor, batch_anchors[1:] != batch_anchors[:-1]
        )
        low, high = np.searchsorted(
            block.offsets, [batch_start, batch_start + len(batch_anchors)]
        )
        is_run_start[block.offsets[low:high] - batch_start] = True
        positions = np.flatnonzero(is_run_start)
        starts.append(batch_start + positions)
        anchors.append(batch_anchors[positions])
        prev_anchor = batch_anchors[-1]
    return np.concatenate(starts), np.concatenate(anchors)


def _compute_anchors(data: np.ndarray, length: int) -> np.ndarray:
    digits = pack_digits(data)
    gram_count = len(data) - _gram_bytes(length) + 1
    hashes = np.zeros(gram_count, np.uint64)
    for offset in range(0, _gram_bytes(length), 8):
        hashes ^= hashes >> 29
        hashes += digits[offset : offset + gram_count]
        hashes *= _MULTIPLIER
    window_size = 1
    while window_size < max_strings_per_segment(length):
        step = min(window_size, max_strings_per_segment(length) - window_size)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        window_size += step
    return hashes
