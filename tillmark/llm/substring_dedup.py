"""Cross-document substring deduplication using Rabin-Karp hashes of word n-grams."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.llm.columns import (
    let,
    text_or_empty,
    with_struct_fields,
    join_lookup,
    words_of,
)
from tillmark.llm.recurrence import (
    BUCKET_BYTES,
    Fingerprints,
    plan_corpus_buckets,
    report_recurring,
)
from tillmark.llm.spans import (
    SPANS_TYPE,
    total_span_length,
    pieces_between,
    span_table,
    spans_or_empty,
)
from tillmark.llm.texts import TextBlock, rolling_hashes, split_words, word_windows


def remove_repeated_windows(
    docs: DataFrame, width: int = 13, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every window of `width` words that also occurs in a document with a smaller doc_id.

    All windows are hashed and counted across the corpus, and duplicates are merged into maximal
    spans. Words are split on ASCII whitespace and compared without normalization. The hash
    collision rate is about 1 in 10**13 windows.

    Adds `removed_spans` (word offsets), `n_words`, `n_removed` and `kept_text`, the remaining words
    joined by single spaces.

    Null or empty text has no words, and long texts are not truncated. Repeats within a document
    are kept. Rows that share a doc_id are processed independently and never compared with each
    other. Rows with a null doc_id have nothing removed and cause no removals from other rows.
    """
    if width < 1:
        raise ValueError(f"width must be at least 1, got {width}")
    corpus = plan_corpus_buckets(docs, bucket_bytes)
    spans_df = report_recurring(
        corpus,
        partial(_window_fingerprints, width=width),
        partial(_removal_intervals, width=width),
        f"doc_id bigint, variant int, removed_spans {SPANS_TYPE}",
    )
    joined_df = join_lookup(docs, spans_df, **corpus.keys)
    return with_struct_fields(joined_df, let(words_of(text_or_empty()), _remove_spans))


def _window_fingerprints(block: TextBlock, width: int) -> Fingerprints:
    words = split_words(block)
    windows = word_windows(words, width)
    positions = windows.start - words.offsets[windows.text]
    return Fingerprints(windows.text, *rolling_hashes(words, windows), note=positions)


def _removal_intervals(recurring: np.ndarray, width: int) -> pa.Table:
    duplicates = recurring.compress(recurring["doc_id"] > recurring["first_doc_id"])
    return span_table(
        duplicates, removed_spans=(duplicates["note"], duplicates["note"] + width)
    )


def _remove_spans(words: Column) -> Column:
    spans = spans_or_empty("removed_spans")
    kept_segments = pieces_between(
        spans, F.size(words), lambda pos, length: F.slice(words, pos, length)
    )
    return F.struct(
        spans.alias("removed_spans"),
        F.size(words).cast("long").alias("n_words"),
        total_span_length(spans).alias("n_removed"),
        F.concat_ws(" ", F.flatten(kept_segments)).alias("kept_text"),
    )
