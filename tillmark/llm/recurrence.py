"""Count fingerprints across a corpus and report those that each document shares with others.

1. Each block of documents pre-aggregates its fingerprints. One occurrence per fingerprint, the
   leader, is shuffled to the fingerprint's bucket with the block's count. This limits skew: even a
   passage shared by a third of all documents adds only one record per block to its bucket.
2. Each bucket sums the counts and responds to leaders of fingerprints found in multiple documents.
3. Responses are shuffled to the block's home bucket, where each leader's result is copied to the
   block's other occurrences of that fingerprint, its followers.

The number of buckets scales with the corpus so that each bucket fits in a task's memory.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.llm.arrays import lengths_to_offsets, find_runs, splitmix64
from tillmark.llm.columns import text_or_empty
from tillmark.llm.parcels import (
    PACKED_BATCH_SCHEMA,
    RecordPacker,
    apply_per_bucket,
    materialize_and_free_shuffle,
)
from tillmark.llm.texts import BLOCK_BYTES, TextBlock, iter_text_blocks
from tillmark.session import get_shuffle_partitions

BUCKET_BYTES = 2 * BLOCK_BYTES

_OCCURRENCE_FIELDS = [
    ("key", "u8"),
    ("doc_id", "i8"),
    ("note", "i8"),
    ("variant", "i4"),
    ("bucket", "u4"),
    ("key_bucket", "u4"),
]
_REQUEST_FIELDS = [
    *_OCCURRENCE_FIELDS,
    ("home", "u4"),
    ("in_block", "u4"),
    ("in_several", "?"),
]
_RESPONSE_FIELDS = [*_OCCURRENCE_FIELDS, ("alone", "?"), ("occurrences", "i8")]
_FIRST_DOC_ID_FIELD = ("first_doc_id", "i8")
_SIGNATURE_FIELD = ("signature", "u8")


class Fingerprints(NamedTuple):
    """The fingerprints of a block, in text order, each with a pass-through payload in `note`.

    Two fingerprints match if their keys are equal and their routes map to the same bucket. The
    route takes no storage and contributes more hash bits as the corpus grows, so the collision
    probability does not increase with corpus size.
    """

    text: np.ndarray
    key: np.ndarray
    route: np.ndarray
    note: np.ndarray


class Corpus(NamedTuple):
    """Distinct (doc_id, variant, text) rows with a non-null doc_id, and their bucket count.

    `variant` distinguishes different texts that share a doc_id. `keys` holds the expressions that
    compute both join keys from the input.
    """

    texts: DataFrame
    keys: dict[str, Column]
    buckets: int
    block_bytes: int


def plan_corpus_buckets(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> Corpus:
    """Plan one bucket and two blocks per `bucket_bytes` of text, with equal buckets per task."""
    doc_id = F.col("doc_id").cast("long")
    text = text_or_empty()
    valid_df = docs.filter(doc_id.isNotNull())
    agg_exprs = F.sum(F.octet_length(text)), F.count("*"), F.count_distinct(doc_id)
    n_bytes, n_rows, n_ids = valid_df.agg(*agg_exprs).first()
    keys = {"doc_id": doc_id, "variant": F.lit(0) if n_rows == n_ids else F.hash(text)}
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    texts_df = valid_df.select(
        *(key.alias(name) for name, key in keys.items()), text.alias("text")
    )
    n_buckets = n_partitions * math.ceil((n_bytes or 1) / bucket_bytes / n_partitions)
    return Corpus(
        texts_df if n_rows == n_ids else texts_df.distinct(),
        keys,
        n_buckets,
        bucket_bytes // 2,
    )


def report_recurring(
    corpus: Corpus,
    fingerprint_fn: Callable[[TextBlock], Fingerprints],
    report_fn: Callable[[np.ndarray], pa.Table],
    schema: str,
    signed: bool = False,
) -> DataFrame:
    """Apply `report_fn` to fingerprints found under multiple doc_ids and materialize the result.

    Each call receives all such occurrences for a subset of documents, unordered, with the fields
    `doc_id`, `variant` and `note`, plus the corpus-wide `occurrences` and `first_doc_id`. If
    `signed` is set, `first_doc_id` is replaced by `signature`, which is equal for fingerprints that
    occur in the same documents.
    """
    request_packer = RecordPacker(
        np.dtype([*_REQUEST_FIELDS, _SIGNATURE_FIELD] if signed else _REQUEST_FIELDS),
        corpus.buckets,
    )
    summary_field = _SIGNATURE_FIELD if signed else _FIRST_DOC_ID_FIELD
    response_packer = RecordPacker(
        np.dtype([*_RESPONSE_FIELDS, summary_field]), corpus.buckets
    )
    block_bytes = corpus.block_bytes

    def pack_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in iter_text_blocks(batch["text"], block_bytes):
                records = _aggregate_block(
                    batch[rows], fingerprint_fn(block), request_packer
                )
                yield from request_packer.pack(records).to_batches()

    def pack_responses(records: np.ndarray) -> pa.Table:
        return response_packer.pack(_build_responses(records, response_packer.record))

    # Sort so that a retried task builds the same blocks and leaders have the smallest doc_ids.
    requests_df = corpus.texts.sortWithinPartitions("doc_id", "variant").mapInArrow(
        pack_requests, PACKED_BATCH_SCHEMA
    )
    responses_df = apply_per_bucket(
        requests_df, request_packer, pack_responses, PACKED_BATCH_SCHEMA
    )
    reports_df = apply_per_bucket(
        responses_df,
        response_packer,
        lambda records: report_fn(_propagate_responses(records)),
        schema,
    )
    return materialize_and_free_shuffle(reports_df)


def _aggregate_block(
    docs: pa.RecordBatch, fingerprints: Fingerprints, packer: RecordPacker
) -> np.ndarray:
    doc_ids = docs["doc_id"].to_numpy()
    n_buckets = packer.buckets
    record_doc_ids = doc_ids[fingerprints.text]
    key_buckets = fingerprints.route % np.uint64(n_buckets)
    records = np.zeros(len(fingerprints.key), packer.record)
    records["key"], records["note"], records["key_bucket"] = (
        fingerprints.key,
        fingerprints.note,
        key_buckets,
    )
    records["doc_id"], records["variant"] = (
        record_doc_ids,
        docs["variant"].to_numpy()[fingerprints.text],
    )
    records["bucket"] = records["home"] = splitmix64(doc_ids[:1])[0] % np.uint64(
        n_buckets
    )

    order = np.argsort(fingerprints.key)
    starts, lengths = find_runs(fingerprints.key[order], key_buckets[order])
    leader_idx = np.minimum.reduceat(order, starts)
    last_idx = np.maximum.reduceat(order, starts)
    records["bucket"][leader_idx] = key_buckets[leader_idx]
    records["in_block"][leader_idx] = lengths
    records["in_several"][leader_idx] = (
        record_doc_ids[leader_idx] != record_doc_ids[last_idx]
    )
    if "signature" in records.dtype.names:
        # Sum only the followers' hashes. Most leaders have no followers, and zeros compress well.
        doc_hashes = _document_hashes(doc_ids, docs["variant"].to_numpy())[
            fingerprints.text
        ]
        records["signature"][leader_idx] = (
            np.add.reduceat(doc_hashes[order], starts) - doc_hashes[leader_idx]
        )
    return records


def _document_hashes(doc_ids: np.ndarray, variants: np.ndarray) -> np.ndarray:
    """Hash each (doc_id, variant) pair. A signature is the sum of these hashes."""
    return splitmix64(
        splitmix64(variants.astype(np.int64) + (1 << 32)) + doc_ids.astype(np.uint64)
    )


def _build_responses(records: np.ndarray, response_dtype: np.dtype) -> np.ndarray:
    is_leader = records["in_block"] > 0
    order = np.flatnonzero(is_leader)[np.argsort(records["key"][is_leader])]
    starts, lengths = find_runs(records["key"][order])
    doc_ids = records["doc_id"][order]
    first_doc_ids = np.minimum.reduceat(doc_ids, starts)
    totals = np.add.reduceat(records["in_block"][order], starts, dtype=np.int64)
    is_recurring = np.logical_or.reduceat(records["in_several"][order], starts)
    is_recurring |= first_doc_ids != np.maximum.reduceat(doc_ids, starts)

    leader_idx = order[np.repeat(is_recurring, lengths)]
    lengths = lengths[is_recurring]
    aggregates = {"occurrences": totals[is_recurring]}
    if "first_doc_id" in response_dtype.names:
        aggregates["first_doc_id"] = first_doc_ids[is_recurring]
    else:
        doc_hashes = _document_hashes(
            records["doc_id"][leader_idx], records["variant"][leader_idx]
        )
        doc_hashes += records["signature"][leader_idx]
        aggregates["signature"] = np.add.reduceat(
            doc_hashes, lengths_to_offsets(lengths)[:-1]
        )

    # Restore input order so that each document's responses are contiguous and compress well.
    input_order = np.argsort(leader_idx)
    selected = records.take(
        np.concatenate([leader_idx[input_order], np.flatnonzero(~is_leader)])
    )
    responses = np.zeros(len(selected), response_dtype)
    for field in ("doc_id", "note", "variant", "key_bucket"):
        responses[field] = selected[field]
    responses["bucket"], responses["alone"] = (
        selected["home"],
        selected["in_block"] == 1,
    )
    # The home bucket only uses the key to look up a leader, so zero it if there are no followers.
    responses["key"] = np.where(responses["alone"], 0, selected["key"])
    for field, values in aggregates.items():
        responses[field][: len(leader_idx)] = np.repeat(values, lengths)[input_order]
    return responses


def _propagate_responses(records: np.ndarray) -> np.ndarray:
    group_keys = records["key"] ^ (records["key_bucket"].astype(np.uint64) << 32)
    non_singleton_idx = np.flatnonzero(~records["alone"])
    order = non_singleton_idx[np.argsort(group_keys[non_singleton_idx])]
    starts, lengths = find_runs(group_keys[order])
    response_idx = np.where(records["occurrences"][order] > 0, order, -1)
    leader_idx = np.repeat(np.maximum.reduceat(response_idx, starts), lengths)
    for field in records.dtype.names[-2:]:
        records[field][order[leader_idx >= 0]] = records[field][
            leader_idx[leader_idx >= 0]
        ]
    return records.compress(records["occurrences"] > 0)
