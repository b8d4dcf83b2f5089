"""Helpers to create and share a Spark session. The library also accepts any existing session."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state includes every customer ever seen, so it must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# One (session, config key) entry per active `default_setting` block.
_active_overrides: list[tuple[object, str]] = []
_settings_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the default settings, overridden by `settings`."""
    conf = SparkConf().setAppName("tillmark")
    conf.setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a config value, unless it is already set on the session.

    Session config is shared across threads, so it stays set until the last overlapping block exits.
    """
    override = (spark._jsparkSession, key)
    with _settings_lock:
        should_apply = (
            override in _active_overrides or spark.conf.get(key, None) is None
        )
        if should_apply:
            spark.conf.set(key, value)
            _active_overrides.append(override)
    try:
        yield
    finally:
        if should_apply:
            with _settings_lock:
                _active_overrides.remove(override)
                if override not in _active_overrides:
                    spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently so that small stages don't leave the cluster idle.

    Returns results in input order. If a job fails, its exception is raised after all jobs finish.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        # Each thread inherits the caller's job group, scheduler pool and context variables.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
