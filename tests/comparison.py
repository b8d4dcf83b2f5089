"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

import math
import uuid
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tillmark import plans, streaming


def reference_sql(name: str) -> str:
    """Load the SQL that defines the expected result of a plan or stream."""
    package = streaming if name.startswith("stream_") else plans
    return (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run `sql` over views of the Parquet tables in `data_dir`; return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def physical_plan(df: DataFrame) -> str:
    """Return the output of `df.explain("formatted")` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def capture_executed_plans(spark: SparkSession, job: Callable[[], object]) -> list[str]:
    """Run `job` and return the physical plan of every query it executed, including writes."""
    job_description = uuid.uuid4().hex
    spark.sparkContext.setJobDescription(job_description)
    try:
        job()
    finally:
        spark.sparkContext.setJobDescription(None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    history = spark._jsparkSession.sharedState().statusStore().executionsList()
    executions = map(history.apply, range(history.size()))
    return [
        e.physicalPlanDescription()
        for e in executions
        if e.description() == job_description
    ]


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert multiset equality, comparing floats with a tolerance and other values exactly."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-9)
    return type(found) is type(wanted) and found == wanted


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]
