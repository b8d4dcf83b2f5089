"""Parse raw point-of-sale export lines into typed sales, rejecting invalid lines with a reason."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.delimited import (
    parse_value,
    split_header,
    split_record,
    unquote,
)
from tillmark.functions.measures import sum_columns
from tillmark.sources.schemas import EXPORT_HEADERS, SALE_COLUMNS

FEED_COLUMNS = (
    "sale_id",
    "sale_date",
    "customer_id",
    "product_id",
    "quantity",
    "net_revenue",
    "gross_profit",
)
OK = "ok"
MISSING_COLUMN = "missing_column"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"
OUTCOMES = (OK, MISSING_COLUMN, MALFORMED, BAD_VALUE)


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse lines and add an `outcome`. Valid lines get `FEED_COLUMNS`; others keep their raw text.

    Each line is parsed using its own file's header, so layouts can be mixed freely. Requires no
    shuffle, never raises on bad data, and supports streaming DataFrames.
    """
    headers = {column: header for header, column in EXPORT_HEADERS.items()}
    positions = [
        F.array_position("_names", headers[column]).cast("int")
        for column in FEED_COLUMNS
    ]
    raw_values = {
        f"_{column}": F.trim(unquote(F.get("_fields", F.col("_positions")[index] - 1)))
        for index, column in enumerate(FEED_COLUMNS)
    }
    values = {
        name: parse_value(F.col(f"_{name}"), SALE_COLUMNS[name])
        for name in FEED_COLUMNS
    }
    parse_failures = [
        (F.col(f"_{name}") != "") & F.col(name).isNull() for name in FEED_COLUMNS
    ]
    outcome = (
        F.when(F.array_contains("_positions", 0), MISSING_COLUMN)
        .when(~F.array_size("_fields").eqNullSafe(F.array_size("_names")), MALFORMED)
        .when(reduce(operator.or_, parse_failures), BAD_VALUE)
        .otherwise(OK)
    )
    is_valid = F.col("outcome") == OK
    return (
        feed.withColumn("_names", split_header(F.col("header_line")))
        .withColumn("_positions", F.array(*positions))
        .withColumn("_fields", split_record(F.col("csv_line")))
        .withColumns(raw_values)
        .withColumns(values)
        .withColumn("outcome", outcome)
        .withColumns(
            {
                name: F.when(~is_valid, F.col(name))
                for name in ("header_line", "csv_line")
            }
        )
        .withColumns({name: F.when(is_valid, F.col(name)) for name in FEED_COLUMNS})
        .select(*feed.columns, "outcome", *FEED_COLUMNS)
    )


def accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed sales with their source line and file metadata."""
    accepted = parsed.filter(F.col("outcome") == OK)
    return accepted.select("line_id", "file_name", "received_at", *FEED_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with the raw data needed to fix and resubmit them."""
    return parsed.filter(F.col("outcome") != OK).drop(*FEED_COLUMNS)


def union_line_outcomes(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Union accepted and rejected lines into one row per ingested line."""
    accepted_with_outcome = accepted.withColumn("outcome", F.lit(OK))
    lines = accepted_with_outcome.unionByName(rejected, allowMissingColumns=True)
    return lines.select("line_id", "outcome", *FEED_COLUMNS)


def file_audit(parsed: DataFrame) -> DataFrame:
    """Count each file's lines by outcome and sum the net revenue of its accepted lines."""
    counts = [
        F.count_if(F.col("outcome") == name).alias(f"{name}_lines") for name in OUTCOMES
    ]
    return parsed.groupBy("file_name").agg(*counts, *sum_columns("net_revenue"))
