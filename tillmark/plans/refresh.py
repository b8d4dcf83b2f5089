"""Resumable nightly refresh: build the marts, then train the models on them."""

import json
import logging
import time
from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillmark.functions.dates import DateLike, resolve_as_of_date
from tillmark.models.holidays import read_holidays
from tillmark.plans.common import resolve_output_folder
from tillmark.plans.marts import store_marts
from tillmark.plans.training import MODEL_OUTPUTS, train_all
from tillmark.sources import files
from tillmark.sources.schemas import ENRICHED_SALES, HOLIDAYS, RFM_MART
from tillmark.sources.star import MART_TABLES, STAR_TABLES
from tillmark.sources.tables import find_table, is_complete, read_tables, table_path

_log = logging.getLogger(__name__)

_RUN_LOG_DIR = "_runs"


class RunReport(NamedTuple):
    """A run's number, step statuses (completed, skipped or failed) and elapsed time."""

    run: int
    steps: dict[str, str]
    elapsed_seconds: float


class _StepResult(NamedTuple):
    """The tables a step wrote, keyed by output name, and whether it wrote all expected outputs."""

    outputs: dict[str, str]
    succeeded: bool


class _Run:
    """A numbered run that records each step's state in a JSON file under the output folder.

    A step is skipped if its last attempt succeeded on the same inputs and its outputs are complete.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        previous_runs = files.list_names(spark, files.join(folder, _RUN_LOG_DIR))
        self.number = max(map(int, previous_runs), default=0) + 1
        self._record("run", started=time.time())

    def step(self, name: str, inputs: dict, step_fn: Callable[[], _StepResult]) -> str:
        latest_record = _read_latest_step_record(self._spark, self._folder, name)
        if latest_record.get("succeeded") and latest_record["inputs"] == inputs:
            paths = [
                table_path(self._folder, table)
                for table in latest_record["outputs"].values()
            ]
            if all(is_complete(self._spark, path) for path in paths):
                return "skipped"
        self._record(name)
        result = step_fn()
        self._record(name, inputs=inputs, **result._asdict())
        return "completed" if result.succeeded else "failed"

    def _record(self, name: str, **fields: object) -> None:
        path = files.join(
            self._folder, _RUN_LOG_DIR, f"{self.number:06d}", f"{name}.json"
        )
        files.write_line(self._spark, path, json.dumps({"run": self.number, **fields}))


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: DateLike | None = None,
    marts_only: bool = False,
) -> DataFrame:
    """Build the marts and train the models, skipping up-to-date steps, then list the outputs."""
    folder = resolve_output_folder(spark, data_dir, output_dir)
    run_refresh(spark, data_dir, folder, as_of, marts_only)
    return list_stored_outputs(spark, folder)


def run_staged_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: DateLike | None = None,
) -> DataFrame:
    """Perform a full refresh in two runs: build only the marts, then resume to train the models."""
    folder = resolve_output_folder(spark, data_dir, output_dir)
    run_refresh(spark, data_dir, folder, as_of, marts_only=True)
    return full_refresh(spark, data_dir, folder, as_of)


def run_refresh(
    spark: SparkSession,
    star_dir: str,
    folder: str,
    as_of: DateLike | None,
    marts_only: bool = False,
) -> RunReport:
    """Run the steps that have not yet completed for these inputs and this `as_of` date.

    Mart failures are raised because reports depend on the marts. Reports can tolerate stale models,
    so a training failure is only reported, and the step is retried on the next run.
    """
    start_time = time.monotonic()
    as_of, run = resolve_as_of_date(as_of), _Run(spark, folder)
    mart_inputs = {"as_of": str(as_of), **_get_input_fingerprints(spark, star_dir)}
    step_statuses = {
        "marts": run.step(
            "marts",
            mart_inputs,
            lambda: _run_marts_step(spark, star_dir, folder, as_of),
        )
    }
    if not marts_only:
        model_inputs = {
            "marts_run": _read_latest_step_record(spark, folder, "marts")["run"]
        }
        try:
            step_statuses["models"] = run.step(
                "models",
                model_inputs,
                lambda: _run_models_step(spark, star_dir, folder),
            )
        except Exception:
            _log.exception("step models failed")
            step_statuses["models"] = "failed"
    report = RunReport(run.number, step_statuses, time.monotonic() - start_time)
    _log.info("run %d: %s in %.1f s", *report)
    return report


def list_stored_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """List each output table of the finished steps with its row count and the run that wrote it."""
    empty_schema_reader = spark.read.schema(StructType())
    summaries = []
    for step in ("marts", "models"):
        record = _read_latest_step_record(spark, folder, step)
        for name, table in record.get("outputs", {}).items():
            summary = empty_schema_reader.parquet(table_path(folder, table)).agg(
                F.lit(step).alias("step"),
                F.lit(name).alias("output_name"),
                F.count("*").alias("row_count"),
                F.lit(record["run"]).alias("written_in_run"),
            )
            summaries.append(summary)
    if not summaries:
        raise FileNotFoundError(f"no refresh has finished a step in {folder}")
    return reduce(DataFrame.unionByName, summaries)


def _read_latest_step_record(spark: SparkSession, folder: str, step: str) -> dict:
    """Return the record of a step's latest attempt, or an empty dict if missing or truncated."""
    paths = files.glob(spark, files.join(folder, _RUN_LOG_DIR, "*", f"{step}.json"))
    line = files.read_first_line(spark, paths[-1]) if paths else None
    try:
        return json.loads(line or "{}")
    except json.JSONDecodeError:
        return {}


def _get_input_fingerprints(spark: SparkSession, star_dir: str) -> dict[str, str]:
    paths = [
        find_table(spark, star_dir, table)
        for table in (*STAR_TABLES.values(), HOLIDAYS)
    ]
    return {
        files.qualify_path(spark, path): files.compute_fingerprint(spark, path)
        for path in paths
        if path
    }


def _run_marts_step(
    spark: SparkSession, star_dir: str, folder: str, as_of: DateLike
) -> _StepResult:
    store_marts(spark, star_dir, folder, None, "parquet", as_of)
    return _StepResult(
        {name: table.name for name, table in MART_TABLES.items()}, succeeded=True
    )


def _run_models_step(spark: SparkSession, star_dir: str, folder: str) -> _StepResult:
    sales, rfm = read_tables(spark, folder, ENRICHED_SALES, RFM_MART)
    reports = train_all(sales, rfm, partial(read_holidays, spark, star_dir), folder)
    trained_models = [report.model for report in reports if report.status == "ok"]
    outputs = {model: MODEL_OUTPUTS[model].name for model in trained_models}
    return _StepResult(outputs, succeeded=len(trained_models) == len(reports))
