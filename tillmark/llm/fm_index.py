"""An FM-index (Ferragina and Manzini, 2000) over word ids, with batched phrase search."""

import numpy as np

from tillmark.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)

# Special word ids in a phrase: padding, and a word outside the indexed text's vocabulary.
NO_WORD = -1
UNKNOWN_WORD = -2


class BitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & mask
        )


class WaveletTree:
    """A sequence stored as one bit vector per level, in the pointerless wavelet matrix layout.

    Each level partitions the symbols by one bit, zeros to the left, least significant bit first.
    The leaves are therefore in symbol order, and a traversal from position i along the path of
    symbol c ends at the number of smaller symbols plus the rank of c before i.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def leaf_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each traversal's leaf position. `symbols` defaults to those at `positions`."""
        for level, bits in enumerate(self._levels):
            go_right = (
                bits.get(positions) if symbols is None else symbols & (1 << level) != 0
            )
            ones_before = bits.rank(positions)
            positions = np.where(
                go_right, bits.zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """The Burrows-Wheeler transform of a text in a wavelet tree, with a sampled suffix array."""

    def __init__(self, text: np.ndarray, sample_every: int = 16):
        """Index `text`, an array of non-negative integers that must end in a unique sentinel."""
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_every == 0
        self._size = len(text)
        self._transform = WaveletTree(text[suffixes - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and text position of every match, given one phrase per row."""
        low, high = self._backward_search(phrases)
        return parent_indices(high - low), self._locate(concat_ranges(low, high - low))

    def _backward_search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low = np.zeros(len(phrases), np.int64)
        high = np.where((phrases == UNKNOWN_WORD).any(axis=1), 0, self._size)
        for symbols in phrases.T[::-1]:
            active = np.flatnonzero((low < high) & (symbols != NO_WORD))
            low[active] = self._transform.leaf_rank(low[active], symbols[active])
            high[active] = self._transform.leaf_rank(high[active], symbols[active])
        return low, high

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve rows to text positions by following the LF-mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._is_sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._transform.leaf_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps += 1
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. `text` must end in a unique sentinel."""
    counts = np.bincount(text)
    ranks = lengths_to_offsets(counts)[text]
    tied = np.flatnonzero(counts[text] > 1)
    prefix_len = 1
    while len(tied):
        keys = ranks[tied] << 32 | ranks[tied + prefix_len]
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]
        starts, lengths = find_runs(keys)
        ranks[tied] = (
            (keys >> 32)
            + np.repeat(starts, lengths)
            - np.repeat(*find_runs(keys >> 32))
        )
        tied = tied.compress(np.repeat(lengths > 1, lengths))
        prefix_len = 2 * prefix_len
    suffixes = np.empty(len(text), np.int64)
    suffixes[ranks] = np.arange(len(text))
    return suffixes
