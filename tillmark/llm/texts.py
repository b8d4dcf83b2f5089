"""Array-backed text blocks of a few megabytes, with word tokenisation and n-gram hashing."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tillmark.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    splitmix64,
    batch_slices,
)

WHITE_SPACE = b" \t\n\v\f\r"

# A task's working memory is roughly 40 times the size of the block it is processing.
BLOCK_BYTES = 4 << 20

# Odd multipliers for two independent rolling hashes.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4B)


class TextBlock(NamedTuple):
    """Concatenated UTF-8 texts. Text i is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)


class Words(NamedTuple):
    """The words of a block, as vocabulary indices and as byte ranges in the block's data.

    The words of text i run from `offsets[i]` up to, but not including, `offsets[i + 1]`.
    """

    ids: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def to_text_block(texts: pa.Array) -> TextBlock:
    """Return a `TextBlock` view of a string or binary column, treating nulls as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    data = np.frombuffer(data or b"", np.uint8)
    return TextBlock(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, TextBlock]]:
    """Yield (row slice, block) pairs of about `block_bytes` bytes, without splitting any text."""
    full_block = to_text_block(texts)
    for rows in batch_slices(full_block.sizes, block_bytes):
        offsets = full_block.offsets[rows.start : rows.stop + 1]
        yield rows, TextBlock(
            full_block.data[offsets[0] : offsets[-1]], offsets - offsets[0]
        )


def iter_strings(texts: pa.Array) -> Iterator[str]:
    """Yield each text as a string. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    for text in texts.cast(pa.large_binary()):
        yield (text.as_py() or b"").decode(errors="replace")


def split_words(
    block: TextBlock, separators: bytes = WHITE_SPACE, lower: bool = False
) -> Words:
    """Split texts into non-empty words on any byte in `separators`. `lower` lowercases A-Z only."""
    raw = block.data.tobytes().lower() if lower else block.data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[block.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    word_bytes = raw.translate(None, separators)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(word_bytes),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    offsets = np.searchsorted(starts, block.offsets)
    return Words(words.indices.to_numpy(), words.dictionary, starts, ends, offsets)


class Windows(NamedTuple):
    """Word n-grams, each with its text index, first word index in the block and word count."""

    text: np.ndarray
    start: np.ndarray
    width: np.ndarray


def word_windows(words: Words, width: int, keep_short: bool = False) -> Windows:
    """Return all sliding windows of `width` consecutive words within each text.

    With `keep_short`, a text with at least one word but fewer than `width` gets one shorter window.
    """
    counts = np.maximum(words.counts - width + 1, (words.counts > 0) & keep_short)
    widths = np.repeat(np.minimum(words.counts, width), counts)
    return Windows(
        parent_indices(counts), concat_ranges(words.offsets[:-1], counts), widths
    )


def rolling_hashes(words: Words, windows: Windows) -> Iterator[np.ndarray]:
    """Yield two independent arrays of 64-bit Rabin-Karp hashes, each with one hash per window.

    A window's hash is the polynomial of its word hashes modulo 2**64. It is computed from two
    prefix sums, so its cost does not depend on the window's width.
    """
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.ids
    ]
    ends = windows.start + windows.width
    for base in _HASH_BASES:
        powers = np.cumprod(np.full(len(word_hashes) + 1, base, np.uint64))
        inverse_powers = np.cumprod(
            np.full(len(word_hashes), pow(base, -1, 1 << 64), np.uint64)
        )
        prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(word_hashes * inverse_powers, out=prefix_sums[1:])
        yield splitmix64(
            (prefix_sums[ends] - prefix_sums[windows.start]) * powers[ends]
        )
