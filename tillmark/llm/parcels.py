"""Packed batches for grouping billions of small records in Spark, thousands per row.

A corpus has about as many window fingerprints as words. Shuffling one row per fingerprint would
move several times the size of the text. Instead, each task packs its records for a bucket into one
compressed binary batch, and Spark groups the batches by bucket.
"""

import zlib
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillmark.llm.arrays import find_runs
from tillmark.session import get_shuffle_partitions
from tillmark.workspace import materialize

PACKED_BATCH_SCHEMA = "bucket int, n_records int, payload binary"

_PACKED_BATCH_ARROW_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "n_records": pa.int32(), "payload": pa.binary()}
)
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class RecordPacker(NamedTuple):
    """Serializer for NumPy structured records whose `bucket` field is less than `buckets`.

    A task emits at most `fan_out` batches at a time, so batches stay large as the corpus grows.
    With more buckets than that, a batch initially covers a range of buckets and is routed to an
    arbitrary bucket in that range, where it is split further.
    """

    record: np.dtype
    buckets: int
    fan_out: int = 8192

    def range_sizes(self) -> list[int]:
        """Return the number of buckets per batch at each shuffle stage. The last is always 1."""
        sizes = [1]
        while sizes[0] * self.fan_out < self.buckets:
            sizes.insert(0, sizes[0] * self.fan_out)
        return sizes

    def pack(self, records: np.ndarray, stage: int = 0) -> pa.Table:
        """Pack records into batches, transposing them into byte planes for better compression."""
        range_size = self.range_sizes()[stage]
        codec = pa.Codec("zstd", 1)
        range_ids = records["bucket"] // range_size
        order = np.argsort((range_ids % self.fan_out).astype(np.uint16), kind="stable")
        rows = records.view(np.uint8).reshape(len(records), self.record.itemsize)
        batches = []
        for start, length in zip(*find_runs(range_ids[order])):
            byte_planes = rows.take(order[start : start + length], axis=0).T.copy()
            payload = codec.compress(byte_planes.ravel(), asbytes=True)
            bucket = (
                int(range_ids[order[start]]) * range_size
                + zlib.crc32(payload) % range_size
            )
            batches.append({"bucket": bucket, "n_records": length, "payload": payload})
        return pa.Table.from_pylist(batches, _PACKED_BATCH_ARROW_SCHEMA)

    def unpack(self, batches: pa.Table) -> np.ndarray:
        """Unpack batches into records. Record order is not guaranteed."""
        counts = batches["n_records"].to_pylist()
        record_size = self.record.itemsize
        rows = np.empty((sum(counts), record_size), np.uint8)
        codec = pa.Codec("zstd")
        offset = 0
        for count, payload in zip(counts, batches["payload"]):
            byte_planes = np.frombuffer(
                codec.decompress(payload.as_buffer(), count * record_size), np.uint8
            )
            rows[offset : offset + count] = byte_planes.reshape(record_size, count).T
            offset += count
        return rows.ravel().view(self.record)


def apply_per_bucket(
    batches: DataFrame,
    packer: RecordPacker,
    func: Callable[[np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Call `func` once per bucket with all of that bucket's records."""
    for stage in range(1, len(packer.range_sizes())):
        batches = _apply_grouped(
            batches,
            packer,
            lambda records, stage=stage: packer.pack(records, stage),
            PACKED_BATCH_SCHEMA,
        )
    return _apply_grouped(batches, packer, func, schema)


def materialize_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and have Spark delete its shuffle files immediately.

    Otherwise the files stay on executor disks until the next garbage collection, alongside the
    next step's shuffle files.
    """
    conf = df.sparkSession.conf
    previous_setting = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_setting)


def _apply_grouped(
    batches: DataFrame,
    packer: RecordPacker,
    func: Callable[[np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    # Assign buckets round-robin. Hash partitioning would give some tasks several and others none.
    partitioned = batches.repartitionById(
        get_shuffle_partitions(batches.sparkSession), "bucket"
    )
    return partitioned.groupBy("bucket").applyInArrow(
        lambda group: func(packer.unpack(group)), schema
    )
