"""Utilities for document spans: zero-based, half-open intervals [start, end)."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmark.llm.arrays import list_array, parent_indices, find_runs, struct_array

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

FlatSpans = tuple[np.ndarray, np.ndarray, np.ndarray]


def merge_spans(doc_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> FlatSpans:
    """Merge overlapping or adjacent spans within each document and return them sorted."""
    doc_offsets = doc_idx.astype(np.int64) << 32
    starts = np.sort(doc_offsets + starts)
    ends = np.sort(doc_offsets + ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def flatten_spans(spans: pa.ListArray) -> FlatSpans:
    """Flatten a column of span lists into arrays of row indices, starts and ends."""
    flat_spans = spans.flatten()
    row_idx = parent_indices(spans.value_lengths().fill_null(0).to_numpy())
    return (
        row_idx,
        flat_spans.field("start").to_numpy(),
        flat_spans.field("end").to_numpy(),
    )


def number_documents(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each record's document index and the index of each document's first record.

    Documents are numbered in (doc_id, variant) order.
    """
    order = np.lexsort((records["variant"], records["doc_id"]))
    starts, lengths = find_runs(records["doc_id"][order], records["variant"][order])
    doc_idx = np.empty(len(records), np.int64)
    doc_idx[order] = parent_indices(lengths)
    return doc_idx, order[starts]


def span_table(
    records: np.ndarray, **columns: tuple[np.ndarray, np.ndarray]
) -> pa.Table:
    """Group records by (doc_id, variant) and collect their merged spans into list columns.

    Each column is passed as (starts, ends), with one span per record. Empty spans are dropped.
    """
    doc_idx, first_idx = number_documents(records)
    table = {key: records[key][first_idx] for key in ("doc_id", "variant")}
    for name, (starts, ends) in columns.items():
        non_empty = ends > starts
        row_idx, starts, ends = merge_spans(
            doc_idx[non_empty], starts[non_empty], ends[non_empty]
        )
        counts = np.bincount(row_idx, minlength=len(first_idx))
        table[name] = list_array(counts, struct_array(start=starts, end=ends))
    return pa.table(table)


def spans_or_empty(column_name: str) -> Column:
    """Return a column of span lists with nulls replaced by empty arrays."""
    return F.coalesce(column_name, F.array().cast(SPANS_TYPE))


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    zero = F.lit(0).cast("long")
    return F.aggregate(spans, zero, lambda acc, span: acc + span["end"] - span["start"])


def pieces_between(
    spans: Column, size: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Extract the segments outside the sorted spans using `slice_fn(1-based position, length)`."""
    starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start"], size.cast("long"))
    return F.zip_with(
        starts,
        ends,
        lambda start, end: slice_fn((start + 1).cast("int"), (end - start).cast("int")),
    )


def bytes_between(spans: Column, text: Column) -> Column:
    """Return the substrings of `text` outside the sorted spans, given as UTF-8 byte offsets."""
    text_bytes = text.cast("binary")
    return pieces_between(
        spans,
        F.octet_length(text),
        lambda pos, length: F.substring(text_bytes, pos, length).cast("string"),
    )
