"""Incrementally update stored aggregates from each new load without reprocessing earlier sales."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.batch_table import Batch, BatchTable
from tillmark.functions.dates import DateLike, as_date
from tillmark.functions.measures import sum_columns
from tillmark.operators.reports import monthly_totals, with_average_ticket
from tillmark.operators.rfm import customer_totals, merged_history_aggregates
from tillmark.sources.schemas import SALES, require_columns

_MICROSECOND = timedelta(microseconds=1)


class Progress(NamedTuple):
    """A table's checkpoint: latest load number, exclusive high-water mark and rows processed."""

    number: int = 0
    end: int = 0
    row_count: int = 0

    @classmethod
    def of(cls, table: BatchTable) -> "Progress":
        """Read the progress from the metadata of the table's last batch."""
        return cls(*table.note.get("progress", ()))


class LoadBatch(NamedTuple):
    """The sales whose `loaded_at` lies in `span`, in microseconds since the year 1."""

    number: int
    span: range
    row_count: int
    sales: DataFrame

    def after(self, progress: Progress) -> Progress:
        """Return the progress after merging this load."""
        number = max(self.number, progress.number)
        end = max(self.span.stop, progress.end)
        return Progress(number, end, progress.row_count + self.row_count)


def pending_loads(
    sales: DataFrame, cutoffs: Sequence[DateLike] = (), done: Progress = Progress()
) -> list[LoadBatch]:
    """Split the sales after the `done` checkpoint into loads, starting a new one at each cut-off.

    A load ends at its latest `loaded_at`, so later arrivals form another load. A load's number is
    1 plus the number of cut-offs passed, and always exceeds the previous load's. Raises ValueError
    if there are new rows that no later load would pick up.
    """
    require_columns(sales.columns, ["loaded_at"], SALES.name)
    loaded_at = F.col("loaded_at")
    new_sales = sales.filter(loaded_at >= _micros_to_timestamp(done.end))
    cutoff_flags = [
        (loaded_at.cast("date") >= as_date(day)).cast("int") for day in cutoffs
    ]
    bucket = sum(cutoff_flags, F.lit(1)).alias("stretch")
    buckets = sorted(
        new_sales.groupBy(bucket).agg(F.max(loaded_at), F.count("*")).collect()
    )
    # An unfiltered count reads only the file footers, so earlier sales are not scanned.
    if (
        missed := sales.count()
        - done.row_count
        - sum(row_count for *_, row_count in buckets)
    ) > 0:
        raise ValueError(
            f"{missed} sales have no loaded_at, or one that an earlier load has already covered;"
            " rebuild the table in a new folder"
        )
    loads = []
    for number, latest, row_count in buckets or (
        [] if done.number else [(1, datetime.min, 0)]
    ):
        span = range(done.end, (latest - datetime.min) // _MICROSECOND + 1)
        load_sales = sales.filter(
            loaded_at.between(
                _micros_to_timestamp(span.start), _micros_to_timestamp(span.stop - 1)
            )
        )
        loads.append(
            LoadBatch(max(number, done.number + 1), span, row_count, load_sales)
        )
        done = loads[-1].after(done)
    return loads


def merge_totals(
    table: BatchTable,
    totals: DataFrame,
    batch: Batch,
    aggregates: Sequence[Column],
    derive: Callable[[DataFrame], DataFrame] | None = None,
    **metadata: object,
) -> None:
    """Upsert a batch's totals into the table by key, skipping a batch that is already merged.

    `aggregates` combines a stored row with a new one, and `derive` adds non-additive columns.
    """

    def merge_rows(existing: DataFrame, updates: DataFrame) -> DataFrame:
        merged = (
            existing.select(updates.columns)
            .union(updates)
            .groupBy(table.keys)
            .agg(*aggregates)
        )
        # Summing widens decimals, and every batch must be written with the same schema.
        conformed = merged.to(updates.schema.toNullable())
        return derive(conformed) if derive else conformed

    table.merge(totals, batch, merge_rows, **metadata)


def merge_monthly_sales(mart: BatchTable, load: LoadBatch) -> None:
    """Merge a load into a mart keyed by year and month. Late arrivals update their sale month."""
    sums = sum_columns("net_revenue", "gross_profit", "quantity", "sale_count")
    _merge_load(mart, load, monthly_totals(load.sales), sums, with_average_ticket)


def merge_customer_totals(customers: BatchTable, load: LoadBatch) -> None:
    """Merge a load into purchase histories keyed by customer."""
    _merge_load(
        customers, load, customer_totals(load.sales), merged_history_aggregates()
    )


def merge_outcome(latest_batch: int) -> Column:
    """Label a stored row as inserted, updated or unchanged by the latest batch."""
    return (
        F.when(F.col("first_batch") == latest_batch, "inserted")
        .when(F.col("last_batch") == latest_batch, "updated")
        .otherwise("unchanged")
        .alias("merge_outcome")
    )


def _merge_load(
    table: BatchTable,
    load: LoadBatch,
    totals: DataFrame,
    aggregates: Sequence[Column],
    derive: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Merge a load's totals, tracking the `first_batch` and `last_batch` that wrote to each row."""
    tagged = totals.withColumns(
        dict.fromkeys(["first_batch", "last_batch"], F.lit(load.number))
    )
    lineage = [
        F.min("first_batch").alias("first_batch"),
        F.max("last_batch").alias("last_batch"),
    ]
    progress = load.after(Progress.of(table))
    merge_totals(
        table, tagged, load.span, [*aggregates, *lineage], derive, progress=progress
    )


def _micros_to_timestamp(micros: int) -> Column:
    return F.lit((datetime.min + micros * _MICROSECOND).isoformat()).cast(
        "timestamp_ntz"
    )
