"""Adaptive prefix filtering (Wang, Li and Feng, 2012) on in-memory arrays within a task.

Tokens are sorted by ascending frequency. If two sets of n and m tokens share at least t, then their
first n - t + k and m - t + k tokens share at least k. A longer prefix costs more lookups but
requires more matches, which leaves fewer candidate pairs to verify. Each document chooses its own
k (`level`), and a pair needs at least as many prefix matches as the lower of its two levels.

Tokens that occur in the same documents are interchangeable, so they are stored as one token group.
This reduces a near duplicate's hundreds of shingles to a few groups, each identified by the
signature of the documents that contain it.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from tillmark.llm.arrays import (
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)

# `ends` (one per token group) and `prefix` are exclusive end offsets into the `shared` tokens.
SETS_SCHEMA = """
    doc_id bigint, size int, shared int, level int, prefix int,
    signatures array<bigint>, ends array<int>
"""
LINKS_SCHEMA = "doc_id bigint, other_id bigint"
PAIRS_SCHEMA = f"{LINKS_SCHEMA}, similarity double"

MAX_LEVEL = 8
# Counting one shared prefix token moves about as many bytes as verifying this many tokens.
_MATCH_COST = 16


def prefixed_sets(shared: np.ndarray, threshold: Fraction) -> pa.Table:
    """Return each document's shared token groups, rarest first, and its prefix length.

    `shared` has one record per token that also occurs in another document, with the set size in
    `note`. Unique tokens would sort first and match nothing, so they only shorten the prefix.
    A document whose shortest prefix contains only unique tokens cannot match and is dropped.
    """
    shared = shared.take(np.lexsort((shared["variant"], shared["doc_id"])))
    starts, counts = find_runs(shared["doc_id"], shared["variant"])
    min_overlap = -(
        -shared["note"][starts] * threshold.numerator // threshold.denominator
    )
    can_match = counts >= min_overlap
    docs = shared.take(starts[can_match])
    shared = shared.compress(np.repeat(can_match, counts))
    counts = counts[can_match]
    min_overlap = min_overlap[can_match]

    doc_idx = parent_indices(counts)
    order = np.lexsort((shared["signature"], doc_idx << 40 | shared["occurrences"]))
    level = choose_levels(
        shared["occurrences"][order], counts, min_overlap, docs["note"]
    )
    signatures = shared["signature"][order].view(np.int64)
    starts, group_sizes = find_runs(doc_idx, signatures)
    group_counts = np.bincount(doc_idx[starts])
    ends = starts + group_sizes - lengths_to_offsets(counts)[doc_idx[starts]]
    prefix_lengths = counts - min_overlap + level
    int_columns = {
        "size": docs["note"],
        "shared": counts,
        "level": level,
        "prefix": prefix_lengths,
    }
    return pa.table(
        {
            "doc_id": docs["doc_id"].copy(),
            **{name: values.astype(np.int32) for name, values in int_columns.items()},
            "signatures": list_array(group_counts, signatures[starts]),
            "ends": list_array(group_counts, ends.astype(np.int32)),
        }
    )


def choose_levels(
    frequencies: np.ndarray,
    counts: np.ndarray,
    min_overlap: np.ndarray,
    sizes: np.ndarray,
) -> np.ndarray:
    """Return the prefix level with the lowest estimated cost for each document.

    Each prefix token matches one posting per other document that contains it. At level k, at most
    one in k of those postings yields a candidate, capped at the shortest prefix's posting count.
    """
    posting_offsets = lengths_to_offsets(frequencies - 1)
    doc_starts = lengths_to_offsets(counts)[:-1, None]
    levels = np.minimum(np.arange(1, MAX_LEVEL + 1), min_overlap[:, None])
    n_postings = (
        posting_offsets[doc_starts + (counts - min_overlap)[:, None] + levels]
        - posting_offsets[doc_starts]
    )
    n_candidates = np.minimum(n_postings / levels, n_postings[:, :1])
    return (_MATCH_COST * n_postings + sizes[:, None] * n_candidates).argmin(axis=1) + 1


def link_sets(sets: pa.Table, threshold: Fraction) -> pa.Table:
    """Self-join a bounded batch of sets and link each `label` to the smallest in its component.

    Pairs whose labels are already connected are skipped, so a group of near duplicates yields one
    edge per member instead of one per pair.
    """
    tile = _Tile(sets, threshold)
    original_labels = sets["label"].to_numpy()
    labels = original_labels.copy()
    for row in range(1, len(labels)):
        matches, _ = tile.similar_to(row, np.flatnonzero(labels[:row] != labels[row]))
        if len(matches):
            connected_labels = np.append(labels[matches], labels[row])
            labels[np.isin(labels, connected_labels)] = connected_labels.min()
    is_relabelled = labels != original_labels
    return pa.table(
        {"doc_id": original_labels[is_relabelled], "other_id": labels[is_relabelled]}
    )


def pair_sets(sets: pa.Table, threshold: Fraction) -> pa.Table:
    """Self-join a bounded batch of sets and return the pairs that meet the Jaccard threshold."""
    tile = _Tile(sets, threshold)
    doc_ids = sets["doc_id"].to_numpy()
    matches, scores = zip(
        *(tile.similar_to(row, np.arange(row)) for row in range(len(doc_ids)))
    )
    left_ids = np.repeat(doc_ids, list(map(len, matches)))
    right_ids = doc_ids[np.concatenate(matches)]
    pairs = np.sort([left_ids, right_ids], axis=0)
    return pa.table(
        {"doc_id": pairs[1], "other_id": pairs[0], "similarity": np.concatenate(scores)}
    )


class _Tile:
    """A batch of token sets and their prefixes, stored as bitsets."""

    def __init__(self, sets: pa.Table, threshold: Fraction):
        counts = sets["shared"].to_numpy()
        prefix_lengths = sets["prefix"].to_numpy()
        signatures, ends = (
            sets[name].combine_chunks() for name in ("signatures", "ends")
        )
        row_starts = np.repeat(lengths_to_offsets(counts)[:-1], ends.value_lengths())
        group_sizes = np.diff(row_starts + ends.flatten().to_numpy(), prepend=0)
        tokens = concat_ranges(signatures.flatten().to_numpy(), group_sizes)
        self._prefixes = _build_bitsets(
            tokens[concat_ranges(lengths_to_offsets(counts)[:-1], prefix_lengths)],
            prefix_lengths,
        )
        self._sets = _build_bitsets(tokens, counts)
        self._sizes = sets["size"].to_numpy()
        self._levels = sets["level"].to_numpy()
        self._above, self._below = threshold.as_integer_ratio()

    def similar_to(
        self, row: int, other_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `other_rows` that meet the threshold, and their Jaccard similarities to `row`.

        Only candidates that pass the prefix filter are verified against the full sets.
        """
        min_matches = np.minimum(self._levels[other_rows], self._levels[row])
        candidates = other_rows[
            _intersection_sizes(self._prefixes, other_rows, row) >= min_matches
        ]
        intersection = _intersection_sizes(self._sets, candidates, row)
        union = self._sizes[candidates] - intersection + self._sizes[row]
        is_similar = intersection * self._below >= union * self._above
        return candidates[is_similar], (intersection / union)[is_similar]


def _build_bitsets(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a bitset per row, with one bit for each token that occurs in at least two rows."""
    _, token_ids, frequencies = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    is_shared = (frequencies > 1)[token_ids]
    bit_idx = (np.cumsum(frequencies > 1) - 1)[token_ids[is_shared]]
    bitsets = np.zeros(
        (len(counts), np.count_nonzero(frequencies > 1) // 64 + 1), np.uint64
    )
    np.add.at(
        bitsets,
        (parent_indices(counts)[is_shared], bit_idx >> 6),
        1 << (bit_idx & 63).astype(np.uint64),
    )
    return bitsets


def _intersection_sizes(
    bitsets: np.ndarray, other_rows: np.ndarray, row: int
) -> np.ndarray:
    return np.bitwise_count(bitsets[other_rows] & bitsets[row]).sum(
        axis=1, dtype=np.int64
    )
