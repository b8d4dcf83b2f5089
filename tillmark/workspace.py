"""Intermediate tables, written to shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillmark.sources import files

_LOCAL_MASTER = re.compile(r"local(\[.*\])?")
_scratch_dir: ContextVar[str | None] = ContextVar("disposable_dir", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _LOCAL_MASTER.fullmatch(sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillmark-"))
    return sc.getCheckpointDir()


def new_unique_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return files.join(get_shared_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new path for temporary data needed only until the run's results are written."""
    return files.join(
        _scratch_dir.get() or get_shared_dir(spark), f"stage-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once, write it to the shared directory as Parquet and read it back.

    Operators call this on an aggregate that feeds several branches of a plan, so that the sales
    are scanned once. Unlike a checkpoint, a Parquet table also gives Spark accurate size
    statistics, which it uses to choose downstream join strategies.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def disposable_intermediates(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate tables in a scratch directory that is deleted on exit.

    DataFrames built inside the block must be written or shown before it ends.
    """
    run_dir = new_unique_dir(spark, "run")
    token = _scratch_dir.set(run_dir)
    try:
        yield
    finally:
        _scratch_dir.reset(token)
        file_system, path = files.resolve_path(spark, run_dir)
        file_system.delete(path, True)
