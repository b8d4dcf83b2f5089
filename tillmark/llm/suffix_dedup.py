"""Exact substring deduplication across documents, using suffix arrays.

A single suffix array would be many times the size of the corpus, so it is partitioned into
buckets and built only for candidate suffixes:

1. Count anchors across the corpus. A suffix whose anchor occurs in no other document cannot share
   a long prefix with a suffix in another document, so it is pruned. This misses no duplicates.
2. Partition the remaining suffixes by anchor, so that equal ones land in the same bucket.
3. Sort each bucket with deep-shallow suffix sorting. In a run of suffixes with a long common
   prefix, all except those with the smallest doc_id are duplicates.

Hashes only determine where a suffix is sorted. Matches are determined by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.anchors import split_into_segments, max_strings_per_segment
from tillmark.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    splitmix64,
    batch_slices,
)
from tillmark.llm.columns import text_or_empty, join_lookup
from tillmark.llm.parcels import (
    PACKED_BATCH_SCHEMA,
    RecordPacker,
    apply_per_bucket,
    materialize_and_free_shuffle,
)
from tillmark.llm.recurrence import (
    BUCKET_BYTES,
    Corpus,
    Fingerprints,
    plan_corpus_buckets,
    report_recurring,
)
from tillmark.llm.spans import (
    SPANS_TYPE,
    bytes_between,
    total_span_length,
    flatten_spans,
    number_documents,
    span_table,
    spans_or_empty,
)
from tillmark.llm.suffix_sort import sort_suffixes
from tillmark.llm.texts import TextBlock, iter_text_blocks

_SUFFIX_BATCH_SIZE = 1 << 16
_LOCATION_FIELDS = [
    ("doc_id", "i8"),
    ("variant", "i4"),
    ("bucket", "u4"),
    ("start", "i4"),
]
# A run of duplicate substrings. A nonzero `echo` marks a back-reference: its substrings are
# duplicates only if those `echo` bytes earlier are.
_REPEAT_DTYPE = np.dtype([*_LOCATION_FIELDS, ("n_strings", "i4"), ("echo", "i4")])


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 50,
    bucket_bytes: int = BUCKET_BYTES,
    hot_anchor: int = 16_384,
) -> DataFrame:
    """Remove every substring of `min_length` bytes that also occurs under a smaller doc_id.

    Texts are compared as unnormalised UTF-8, and matches never cross document boundaries. To limit
    skew, suffixes whose anchor occurs more than `hot_anchor` times are partitioned by their own
    bytes instead, which does not affect the result.

    Adds `removed_spans` (maximal, in bytes), `n_bytes`, `n_removed`, `kept_bytes` and `kept_text`.
    A span may end inside a multi-byte character; `kept_text` omits the rest of that character.

    Null texts are treated as empty, and long texts are never truncated. Duplicates within a
    document are kept. Rows that share a doc_id are processed independently and never compared with
    each other. Rows with a null doc_id keep their text and cause no removals from other rows.
    """
    if min_length < 8:
        raise ValueError(f"min_length must be at least 8, got {min_length}")
    corpus = plan_corpus_buckets(docs, bucket_bytes)
    candidates = report_recurring(
        corpus,
        partial(_anchor_fingerprints, length=min_length),
        partial(_candidate_starts, length=min_length, hot_anchor=hot_anchor),
        f"doc_id bigint, variant int, ordinary {SPANS_TYPE}, hot {SPANS_TYPE}",
    )
    docs_with_spans = join_lookup(
        docs, _find_repeated_spans(corpus, candidates, min_length), **corpus.keys
    )
    text = text_or_empty()
    spans = spans_or_empty("removed_spans")
    chunks = bytes_between(spans, text)
    valid_chunks = F.transform(
        chunks, lambda chunk: F.btrim(F.make_valid_utf8(chunk), F.lit("�"))
    )
    return docs_with_spans.withColumns(
        {
            "removed_spans": spans,
            "n_bytes": F.octet_length(text).cast("long"),
            "n_removed": total_span_length(spans),
            "kept_bytes": F.concat_ws("", chunks).cast("binary"),
            "kept_text": F.when(
                F.size(spans) > 0, F.concat_ws("", valid_chunks)
            ).otherwise(text),
        }
    )


def _anchor_fingerprints(block: TextBlock, length: int) -> Fingerprints:
    segments = split_into_segments(block, length)
    start = segments.start - block.offsets[segments.text]
    # Half of the hash is enough here: a collision only adds a few more suffixes to sort.
    key = segments.anchor & np.uint64(0xFFFFFFFF)
    route = segments.anchor >> 32
    return Fingerprints(
        segments.text, key, route, note=start * length + segments.n_strings
    )


def _candidate_starts(recurring: np.ndarray, length: int, hot_anchor: int) -> pa.Table:
    start, n_strings = np.divmod(recurring["note"], length)
    is_hot = recurring["occurrences"] > hot_anchor
    return span_table(
        recurring,
        ordinary=(start, start + n_strings * ~is_hot),
        hot=(start, start + n_strings * is_hot),
    )


def _find_repeated_spans(
    corpus: Corpus, candidates: DataFrame, length: int
) -> DataFrame:
    segment_packer = RecordPacker(_segment_dtype(length), corpus.buckets)
    repeat_packer = RecordPacker(_REPEAT_DTYPE, corpus.buckets)
    # Segments overlap, so they need more memory than fingerprints.
    block_bytes = corpus.block_bytes // 2

    def pack_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in iter_text_blocks(batch["text"], block_bytes):
                records = _candidate_segments(batch[rows], block, length)
                records["bucket"] = records["anchor"] % segment_packer.buckets
                yield from segment_packer.pack(records).to_batches()

    def find_and_pack_repeats(records: np.ndarray) -> pa.Table:
        repeats = np.concatenate(list(_find_bucket_repeats(records, length)))
        repeats["bucket"] = splitmix64(repeats["doc_id"]) % np.uint64(
            repeat_packer.buckets
        )
        return repeat_packer.pack(repeats)

    def merge_spans(records: np.ndarray) -> pa.Table:
        repeats = _resolve_back_references(records)
        ends = repeats["start"] + repeats["n_strings"] + (length - 1)
        return span_table(repeats, removed_spans=(repeats["start"], ends))

    texts = corpus.texts.join(candidates, ["doc_id", "variant"])
    packed_segments = texts.sortWithinPartitions("doc_id", "variant").mapInArrow(
        pack_segments, PACKED_BATCH_SCHEMA
    )
    packed_repeats = apply_per_bucket(
        packed_segments, segment_packer, find_and_pack_repeats, PACKED_BATCH_SCHEMA
    )
    schema = f"doc_id bigint, variant int, removed_spans {SPANS_TYPE}"
    return materialize_and_free_shuffle(
        apply_per_bucket(packed_repeats, repeat_packer, merge_spans, schema)
    )


def _segment_dtype(length: int) -> np.dtype:
    """Return the dtype of a segment and its zero-padded bytes. `settled` segments skip sorting."""
    width = -(-(length + max_strings_per_segment(length) - 1) // 8) * 8
    return np.dtype(
        [
            *_REPEAT_DTYPE.descr,
            ("anchor", "u4"),
            ("settled", "?"),
            ("bytes", "u1", width),
        ]
    )


def _candidate_segments(
    docs: pa.RecordBatch, block: TextBlock, length: int
) -> np.ndarray:
    regular = _combine_duplicate_segments(
        _extract_segments(docs, block, "ordinary", length)
    )
    hot = _combine_duplicate_segments(_extract_segments(docs, block, "hot", length))
    exploded = _combine_duplicate_segments(
        _explode_segments(hot.compress(~hot["settled"]), length)
    )
    return np.concatenate([regular, hot.compress(hot["settled"]), exploded])


def _extract_segments(
    docs: pa.RecordBatch, block: TextBlock, span_col: str, length: int
) -> np.ndarray:
    """Build segment records for the substrings that start within the spans in `span_col`."""
    rows, starts, ends = flatten_spans(docs[span_col])
    sizes = ends - starts + (length - 1)
    excerpts = TextBlock(
        block.data[concat_ranges(block.offsets[rows] + starts, sizes)],
        lengths_to_offsets(sizes),
    )
    segments = split_into_segments(excerpts, length)

    records = np.zeros(len(segments.start), _segment_dtype(length))
    for key in ("doc_id", "variant"):
        records[key] = docs[key].to_numpy()[rows[segments.text]]
    records["start"] = segments.start + (starts - excerpts.offsets[:-1])[segments.text]
    records["n_strings"], records["anchor"] = segments.n_strings, segments.anchor
    width = records["bytes"].shape[1]
    content = sliding_window_view(np.pad(excerpts.data, (0, width)), width)[
        segments.start
    ]
    records["bytes"] = (
        content * np.tri(width, dtype=np.uint8)[segments.n_strings + (length - 2)]
    )
    return records


def _explode_segments(segments: np.ndarray, length: int) -> np.ndarray:
    """Explode segments into one segment per substring, using its content hash as the anchor."""
    parent = parent_indices(segments["n_strings"])
    offset = concat_ranges(np.zeros(len(segments), np.int64), segments["n_strings"])
    exploded = segments.take(parent)
    exploded["start"] += offset
    exploded["n_strings"], exploded["bytes"] = 1, 0
    exploded["bytes"][:, :length] = sliding_window_view(segments["bytes"], length, 1)[
        parent, offset
    ]
    exploded["anchor"] = _content_hash(exploded)
    return exploded


def _content_hash(segments: np.ndarray) -> np.ndarray:
    hashes = segments["n_strings"].astype(np.uint64)
    for digit in np.ascontiguousarray(segments["bytes"]).view(np.uint64).T:
        hashes = splitmix64(hashes + digit)
    return hashes


def _combine_duplicate_segments(segments: np.ndarray) -> np.ndarray:
    """Combine equal segments map-side so that only the first occurrence needs sorting.

    Segments must be in text order. Copies in later documents are always duplicates, and copies in
    the same text become back-references to the first. Both have their bytes zeroed and are
    partitioned by doc_id.
    """
    order = np.argsort(_content_hash(segments))
    content = segments["bytes"][order]
    starts, lengths = find_runs(
        content.view(f"S{content.shape[1]}")[:, 0], segments["n_strings"][order]
    )
    first = np.empty_like(order)
    first[order] = np.repeat(np.minimum.reduceat(order, starts), lengths)
    doc_id, variant, start = (
        segments[field] for field in ("doc_id", "variant", "start")
    )
    in_same_text = (doc_id == doc_id[first]) & (variant == variant[first])
    segments["echo"] = (start - start[first]) * in_same_text
    duplicate_idx = np.flatnonzero((doc_id > doc_id[first]) | (segments["echo"] > 0))
    segments["settled"][duplicate_idx], segments["bytes"][duplicate_idx] = True, 0
    segments["anchor"][duplicate_idx] = splitmix64(doc_id[duplicate_idx])
    return segments


def _find_bucket_repeats(segments: np.ndarray, length: int) -> Iterator[np.ndarray]:
    yield segments.compress(segments["settled"])[list(_REPEAT_DTYPE.names)].astype(
        _REPEAT_DTYPE
    )
    unresolved = np.flatnonzero(~segments["settled"])
    order = unresolved[np.argsort(segments["anchor"][unresolved])]
    starts, lengths = find_runs(segments["anchor"][order])
    offsets = lengths_to_offsets(lengths)
    suffix_counts = np.add.reduceat(segments["n_strings"][order], starts)
    for batch in batch_slices(suffix_counts, _SUFFIX_BATCH_SIZE):
        yield _find_repeats(
            segments.take(order[offsets[batch.start] : offsets[batch.stop]]), length
        )


def _find_repeats(segments: np.ndarray, length: int) -> np.ndarray:
    """Use a suffix array to find runs of substrings that also occur under a smaller doc_id."""
    width = segments["bytes"].shape[1]
    parent = parent_indices(segments["n_strings"])
    positions = concat_ranges(width * np.arange(len(segments)), segments["n_strings"])
    suffix_array, ranks = sort_suffixes(segments["bytes"].ravel(), positions, length)

    starts, lengths = find_runs(ranks)
    doc_ids = segments["doc_id"][parent[suffix_array]]
    min_doc_ids = np.repeat(np.minimum.reduceat(doc_ids, starts), lengths)
    repeat_positions = np.sort(positions[suffix_array[doc_ids > min_doc_ids]])

    starts, lengths = find_runs(repeat_positions - np.arange(len(repeat_positions)))
    segment_idx, offset = np.divmod(repeat_positions[starts], width)
    repeats = segments.take(segment_idx)[list(_REPEAT_DTYPE.names)].astype(
        _REPEAT_DTYPE
    )
    repeats["start"] += offset
    repeats["n_strings"] = lengths
    return repeats


def _resolve_back_references(records: np.ndarray) -> np.ndarray:
    """Return the confirmed duplicates plus the substrings that back-reference one.

    `records` must contain every record for the documents it covers.
    """
    position = number_documents(records)[0] << 32 | records["start"]
    is_ref = records["echo"] > 0
    repeats = records.compress(~is_ref)
    refs = records.compress(is_ref)
    starts = np.sort(position[~is_ref])
    ends = np.sort(position[~is_ref] + repeats["n_strings"])
    ref_starts = concat_ranges(position[is_ref], refs["n_strings"])
    parent = parent_indices(refs["n_strings"])
    sources = ref_starts - refs["echo"][parent]
    is_repeat = np.searchsorted(starts, sources, "right") > np.searchsorted(
        ends, sources, "right"
    )
    # Hot segments are exploded into single substrings, which may themselves be back-references.
    is_repeat |= np.isin(sources, ref_starts[is_repeat], kind="sort")
    resolved = refs.take(parent[is_repeat])
    resolved["start"], resolved["n_strings"] = ref_starts[is_repeat] & 0xFFFFFFFF, 1
    return np.concatenate([repeats, resolved])
