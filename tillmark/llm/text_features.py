"""Topic-independent features that measure how closely a text resembles prose."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillmark.llm.arrays import parent_indices, find_runs
from tillmark.llm.stop_words import STOP_WORDS
from tillmark.llm.texts import (
    TextBlock,
    Words,
    rolling_hashes,
    split_words,
    iter_text_blocks,
    word_windows,
)

_CHARACTER_CLASSES = {
    "capital_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "stop_mark_share": ".,;:",
    "exclamation_share": "!?",
    "symbol_share": "#$%&*+<=>@\\^_`{|}~",
}

FEATURES = (
    "log_words",
    "mean_word_length",
    "short_word_share",
    "stop_word_share",
    "distinct_word_share",
    "top_word_share",
    "echo_word_share",
    "repeated_trigram_share",
    "log_words_per_line",
    "repeated_line_share",
    *_CHARACTER_CLASSES,
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of `FEATURES` per text, without truncation. Null or empty texts get zeros."""
    return np.concatenate(
        [_block_features(block) for _, block in iter_text_blocks(texts)]
    )


def _block_features(block: TextBlock) -> np.ndarray:
    words = split_words(block, lower=True)
    lines = split_words(block, b"\n")
    repeated_lines = _count_repeats(
        parent_indices(lines.counts), lines.ids, len(lines.counts)
    )[0]
    features = {
        **_word_features(words),
        **_character_shares(block),
        "log_words_per_line": np.log1p(words.counts / np.maximum(lines.counts, 1)),
        "repeated_line_share": repeated_lines / np.maximum(lines.counts, 1),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _word_features(words: Words) -> dict[str, np.ndarray]:
    text_idx = parent_indices(words.counts)
    lengths = words.ends - words.starts
    n_texts = len(words.counts)
    stop_words = pa.array(STOP_WORDS).cast(words.vocabulary.type)
    is_stop_word = pc.is_in(words.vocabulary, stop_words).to_numpy(zero_copy_only=False)
    repeats_previous = (words.ids[1:] == words.ids[:-1]) & (
        text_idx[1:] == text_idx[:-1]
    )
    n_repeats, max_repeats = _count_repeats(text_idx, words.ids, n_texts)
    trigrams = word_windows(words, 3)
    trigram_ids = next(rolling_hashes(words, trigrams)) >> 32
    totals = {
        "mean_word_length": np.bincount(text_idx, lengths, n_texts),
        "short_word_share": np.bincount(text_idx, lengths <= 3, n_texts),
        "stop_word_share": np.bincount(text_idx, is_stop_word[words.ids], n_texts),
        "distinct_word_share": words.counts - n_repeats,
        "top_word_share": max_repeats,
        "echo_word_share": np.bincount(text_idx[1:], repeats_previous, n_texts),
        "repeated_trigram_share": _count_repeats(trigrams.text, trigram_ids, n_texts)[
            0
        ],
    }
    shares = {
        name: total / np.maximum(words.counts, 1) for name, total in totals.items()
    }
    return {"log_words": np.log1p(words.counts), **shares}


def _count_repeats(
    text_idx: np.ndarray, ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total and maximum per-id repeat counts, excluding first occurrences."""
    pairs = np.sort(text_idx << 32 | ids.astype(np.int64))
    starts, lengths = find_runs(pairs)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, pairs[starts] >> 32, lengths - 1)
    return np.bincount(pairs[starts] >> 32, lengths - 1, n_texts), max_repeats


def _character_shares(block: TextBlock) -> dict[str, np.ndarray]:
    lookup = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values(), 1):
        lookup[list(characters.encode())] = class_id
    class_ids = np.frombuffer(
        block.data.tobytes().translate(lookup.tobytes()), np.uint8
    )
    return {
        name: np.diff(
            np.searchsorted(np.flatnonzero(class_ids == class_id), block.offsets)
        )
        / np.maximum(block.sizes, 1)
        for class_id, name in enumerate(_CHARACTER_CLASSES, 1)
    }
