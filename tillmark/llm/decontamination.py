"""Detect benchmark contamination in training text, using one FM-index per corpus shard.

A shard is a few megabytes of documents within a task. It is indexed and searched locally, so the
corpus is never shuffled. The benchmark is broadcast in blocks of bounded size.
"""

import math
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.llm.arrays import (
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    struct_array,
)
from tillmark.llm.columns import text_or_empty, with_struct_fields
from tillmark.llm.fm_index import NO_WORD, UNKNOWN_WORD, FMIndex
from tillmark.llm.spans import (
    SPANS_TYPE,
    bytes_between,
    total_span_length,
    flatten_spans,
    merge_spans,
)
from tillmark.llm.texts import (
    BLOCK_BYTES,
    TextBlock,
    Words,
    split_words,
    to_text_block,
    iter_text_blocks,
    word_windows,
)
from tillmark.workspace import materialize

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = bytes(range(128)).translate(
    None, (string.ascii_letters + string.digits).encode()
)
_MATCHES_SCHEMA = f"n_words bigint, hit_words {SPANS_TYPE}, removed_spans {SPANS_TYPE}, item_ids array<string>"


class _BenchmarkPhrases(NamedTuple):
    """The distinct word n-grams of a benchmark block, with an inverted index to their items."""

    vocabulary: pa.Array
    words: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    width: int = 10,
    shard_bytes: int = BLOCK_BYTES,
    benchmark_bytes: int = 8 << 20,
) -> DataFrame:
    """Flag and remove every n-gram of `width` words that also occurs in a benchmark item.

    Shorter items must match in full. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A to Z lower-cased. The corpus is scanned once per `benchmark_bytes` of the
    benchmark's (item_id, text) rows, which bounds the broadcast size.

    Adds `n_words`, `hit_words` (merged word spans), `removed_spans` (the same in UTF-8 bytes),
    `item_ids` (as sorted strings), `n_hit`, `contaminated` and `kept_text` (the text with the spans
    removed).

    Null or empty text has no words and is not contaminated, and long texts are never truncated.
    Each row is checked on its text alone, so null and duplicate doc_ids have no effect. An item
    with no words matches nothing, a duplicate item_id is listed once, and a null one becomes "".
    """
    if width < 1:
        raise ValueError(f"width must be at least 1, got {width}")
    empty_matches = {
        "hit_words": F.array().cast(SPANS_TYPE),
        "item_ids": F.array().cast("array<string>"),
    }
    annotated_df = docs_df.withColumns(empty_matches)
    text = text_or_empty()
    for block_idx, items in enumerate(
        _iter_benchmark_blocks(benchmark_df, benchmark_bytes)
    ):
        # Broadcast a plain tuple so that executors without this package can deserialize it.
        phrases_bc = docs_df.sparkSession.sparkContext.broadcast(
            tuple(_build_phrases(items, width))
        )
        matches = _make_search_udf(phrases_bc, shard_bytes)(
            text, "hit_words", "item_ids"
        )
        annotated_df = with_struct_fields(
            materialize(annotated_df) if block_idx else annotated_df, matches
        )
    return annotated_df.withColumns(
        {
            "item_ids": F.sort_array(F.array_distinct("item_ids")),
            "n_hit": total_span_length(F.col("hit_words")),
            "contaminated": F.size("hit_words") > 0,
            "kept_text": F.concat_ws("", bytes_between(F.col("removed_spans"), text)),
        }
    )


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    item_id = text_or_empty("item_id").alias("item_id")
    text = text_or_empty().alias("text")
    items_df = materialize(benchmark_df.select(item_id, text).distinct())
    total_bytes = items_df.agg(
        F.sum(F.octet_length("item_id") + F.octet_length("text"))
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block_idx in range(n_blocks):
        yield items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_idx
        ).toArrow()


def _build_phrases(items: pa.Table, width: int) -> _BenchmarkPhrases:
    words = split_words(
        to_text_block(items["text"].combine_chunks()), _SEPARATORS, lower=True
    )
    windows = word_windows(words, width, keep_short=True)
    padded = np.full((len(windows.start), width), NO_WORD, np.int32)
    word_mask = np.arange(width) < windows.width[:, None]
    padded[word_mask] = words.ids[concat_ranges(windows.start, windows.width)]
    unique_phrases, phrase_idx = np.unique(padded, axis=0, return_inverse=True)
    phrase_idx, item_idx = _distinct_pairs(phrase_idx.ravel(), windows.text)
    offsets = lengths_to_offsets(np.bincount(phrase_idx))
    return _BenchmarkPhrases(
        words.vocabulary,
        unique_phrases,
        offsets,
        item_idx,
        items["item_id"].combine_chunks(),
    )


def _make_search_udf(phrases_bc: Broadcast, shard_bytes: int) -> Callable[..., Column]:
    @F.arrow_udf(_MATCHES_SCHEMA)
    def search(texts: pa.Array, hit_words: pa.Array, item_ids: pa.Array) -> pa.Array:
        matches = [
            _search_shard(
                shard,
                _BenchmarkPhrases(*phrases_bc.value),
                hit_words[rows],
                item_ids[rows],
            )
            for rows, shard in iter_text_blocks(texts, shard_bytes)
        ]
        return pa.concat_arrays(matches)

    return search


def _search_shard(
    shard: TextBlock,
    phrases: _BenchmarkPhrases,
    prev_hits: pa.ListArray,
    prev_item_ids: pa.ListArray,
) -> pa.StructArray:
    """Return each text's matches, merged with those from previous benchmark blocks."""
    words = split_words(shard, _SEPARATORS, lower=True)
    phrase_idx, text_idx, start = _find_occurrences(words, phrases)
    new_hits = (
        text_idx,
        start,
        start + (phrases.words != NO_WORD).sum(axis=1)[phrase_idx],
    )
    rows, starts, ends = merge_spans(
        *map(np.concatenate, zip(new_hits, flatten_spans(prev_hits)))
    )
    span_counts = np.bincount(rows, minlength=len(words.counts))
    word_offsets = words.offsets[rows]
    byte_starts = words.starts[word_offsets + starts] - shard.offsets[rows]
    byte_ends = words.ends[word_offsets + ends - 1] - shard.offsets[rows]
    return struct_array(
        n_words=words.counts,
        hit_words=list_array(span_counts, struct_array(start=starts, end=ends)),
        removed_spans=list_array(
            span_counts, struct_array(start=byte_starts, end=byte_ends)
        ),
        item_ids=_collect_item_ids(text_idx, phrase_idx, phrases, prev_item_ids),
    )


def _find_occurrences(
    words: Words, phrases: _BenchmarkPhrases
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the phrase index, text index and word offset in that text of each match in a shard."""
    # Terminate each text with a unique sentinel so that matches cannot cross text boundaries.
    n_texts = len(words.counts)
    symbols = np.insert(words.ids + n_texts, words.offsets[1:], np.arange(n_texts))
    shard_symbols = pc.add(pc.index_in(phrases.vocabulary, words.vocabulary), n_texts)
    word_to_symbol = np.append(
        shard_symbols.fill_null(UNKNOWN_WORD).to_numpy(), NO_WORD
    ).astype(np.int32)
    phrase_idx, positions = FMIndex(symbols).find(word_to_symbol[phrases.words])
    text_starts = lengths_to_offsets(words.counts + 1)
    text_idx = np.searchsorted(text_starts, positions, side="right") - 1
    return phrase_idx, text_idx, positions - text_starts[text_idx]


def _collect_item_ids(
    text_idx: np.ndarray,
    phrase_idx: np.ndarray,
    phrases: _BenchmarkPhrases,
    prev_item_ids: pa.ListArray,
) -> pa.ListArray:
    text_idx, phrase_idx = _distinct_pairs(text_idx, phrase_idx)
    item_counts = np.diff(phrases.item_offsets)[phrase_idx]
    item_idx = phrases.items[
        concat_ranges(phrases.item_offsets[phrase_idx], item_counts)
    ]
    text_idx, item_idx = _distinct_pairs(np.repeat(text_idx, item_counts), item_idx)
    text_idx = np.concatenate(
        [text_idx, parent_indices(prev_item_ids.value_lengths().to_numpy())]
    )
    chunks = phrases.item_ids.take(item_idx), prev_item_ids.flatten()
    item_ids = pa.concat_arrays([chunk.cast(pa.string()) for chunk in chunks])
    return list_array(
        np.bincount(text_idx, minlength=len(prev_item_ids)),
        item_ids.take(np.argsort(text_idx)),
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left.astype(np.int64) << 32 | right), 1 << 32)
