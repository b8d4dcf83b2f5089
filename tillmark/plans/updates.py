"""Incremental table updates from corrections and new loads.

Every plan can be rerun on the same output folder to process data received since the last run.
"""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.batch_table import BatchTable, id_part
from tillmark.functions.dates import DateLike, resolve_as_of_date
from tillmark.operators import corrections, incremental, restatement, rfm
from tillmark.operators.incremental import LoadBatch, Progress, pending_loads
from tillmark.operators.reports import MONTH_KEYS
from tillmark.plans.common import resolve_output_folder, cast_decimals_to_double
from tillmark.session import run_concurrently
from tillmark.sources import files
from tillmark.sources.schemas import (
    ABC_MART,
    CORRECTIONS,
    MONTHLY_MART,
    RFM_MART,
    SALES,
)
from tillmark.sources.tables import (
    require_table_path,
    read_table,
    read_tables,
    write_table,
)

UNCORRECTED_SUBDIR = "uncorrected"


def apply_sale_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge corrections and cancellations into a stored copy of the sales, keeping the latest.

    Each run processes new sales and corrections. The copy is partitioned by ranges of about a
    million sale IDs, and only the affected partitions are read and rewritten.
    """
    path = files.join(
        resolve_output_folder(spark, data_dir, output_dir), "corrected_sales"
    )
    partition_expr = id_part("sale_id", run_bits=20, parts=4096)
    ledger = BatchTable(spark, path, corrections.LINE_KEY, partition_expr)
    sales, corrections_df = read_tables(spark, data_dir, SALES, CORRECTIONS)
    progress = Progress.of(ledger)
    new_sales = sales.limit(0)
    for load in pending_loads(sales, done=progress):
        progress = load.after(progress)
        new_sales = new_sales.union(load.sales)
    new_corrections, checkpoint = _get_new_corrections(
        corrections_df, ledger.note.get("corrections")
    )
    if progress != Progress.of(ledger) or checkpoint != ledger.note["corrections"]:
        entries = corrections.ledger_entries(new_sales, new_corrections)
        run_number = _get_next_run_number(ledger)
        metadata = {"run": run_number, "progress": progress, "corrections": checkpoint}
        ledger.merge(entries, run_number, corrections.post_entries, **metadata)
    value_columns = [
        "sale_date",
        "customer_id",
        "quantity",
        "net_revenue",
        "gross_profit",
    ]
    current_sales = corrections.current_sales(ledger.read())
    return current_sales.select(*corrections.LINE_KEY, *value_columns, "is_corrected")


def restate_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: DateLike | None = None,
) -> DataFrame:
    """Apply corrections to the monthly, customer and product marts and return the differences.

    Marts built from the uncorrected sales are stored in a subfolder. Their underlying totals are
    recomputed only when the sales table changes.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir)
    as_of_date = resolve_as_of_date(as_of)
    sales, corrections_df = read_tables(spark, data_dir, SALES, CORRECTIONS)
    totals = BatchTable(spark, files.join(folder, UNCORRECTED_SUBDIR, "item_totals"))
    fingerprint = files.compute_fingerprint(
        spark, require_table_path(spark, data_dir, SALES)
    )
    if totals.note.get("source") != fingerprint:
        run_number = _get_next_run_number(totals)
        totals.replace(
            restatement.item_totals(sales),
            run_number,
            run=run_number,
            source=fingerprint,
        )
    restate = partial(restatement.restate_totals, totals.read(), sales, corrections_df)
    write_jobs = [
        lambda: _write_marts(
            totals.read(), files.join(folder, UNCORRECTED_SUBDIR), as_of_date
        ),
        lambda: _write_marts(restate(), folder, as_of_date),
    ]
    return cast_decimals_to_double(
        restatement.compare_items(*run_concurrently(spark, write_jobs))
    )


def monthly_sales_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[DateLike] = (),
) -> DataFrame:
    """Merge newly loaded sales into the monthly mart, in batches split at `cutoffs`."""
    mart = open_monthly_mart(spark, resolve_output_folder(spark, data_dir, output_dir))
    loads = pending_loads(
        read_table(spark, data_dir, SALES), cutoffs, Progress.of(mart)
    )
    return update_monthly_mart(mart, loads)


def rfm_metrics_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[DateLike] = (),
    as_of: DateLike | None = None,
) -> DataFrame:
    """Merge new sales into customer totals and return RFM metrics with the last merge outcome.

    Recency is computed at read time, so it stays current for customers with no new sales.
    """
    path = files.join(
        resolve_output_folder(spark, data_dir, output_dir), "customer_totals"
    )
    customer_totals = BatchTable(spark, path, ["customer_id"], id_part("customer_id"))
    for load in pending_loads(
        read_table(spark, data_dir, SALES), cutoffs, Progress.of(customer_totals)
    ):
        incremental.merge_customer_totals(customer_totals, load)
    outcome = incremental.merge_outcome(
        max(Progress.of(customer_totals).number, len(cutoffs) + 1)
    )
    metrics = rfm.with_recency(customer_totals.read(), as_of)
    return cast_decimals_to_double(
        metrics.select("customer_id", "last_sale_date", *rfm.MEASURES, outcome)
    )


def open_monthly_mart(spark: SparkSession, folder: str) -> BatchTable:
    """Open the incrementally updated monthly mart in `folder`."""
    return BatchTable(spark, files.join(folder, "monthly_sales"), MONTH_KEYS)


def update_monthly_mart(mart: BatchTable, loads: Iterable[LoadBatch]) -> DataFrame:
    """Merge each load exactly once, in any order, and return the updated mart."""
    for load in loads:
        incremental.merge_monthly_sales(mart, load)
    return cast_decimals_to_double(
        mart.read().select(*MONTHLY_MART.columns, "last_batch")
    )


def _get_next_run_number(table: BatchTable) -> int:
    return table.note.get("run", 0) + 1


def _get_new_corrections(
    corrections_df: DataFrame, checkpoint: list | None
) -> tuple[DataFrame, list]:
    """Return the corrections after `checkpoint` and the updated [max ID, row count] checkpoint.

    IDs normally increase in arrival order. If a lower ID arrives late, all corrections are
    returned for reprocessing.
    """
    correction_id = F.col("correction_id")
    high_water_mark, previous_count = checkpoint or (None, 0)
    in_processed_range = correction_id <= F.lit(high_water_mark)
    *new_checkpoint, count_in_range = corrections_df.agg(
        F.max(correction_id), F.count("*"), F.count_if(in_processed_range)
    ).first()
    return (
        corrections_df.filter(~in_processed_range)
        if 0 < previous_count == count_in_range
        else corrections_df
    ), new_checkpoint


def _write_marts(totals: DataFrame, folder: str, as_of: DateLike) -> DataFrame:
    write_jobs = [
        lambda: write_table(restatement.monthly_mart(totals), folder, MONTHLY_MART),
        lambda: write_table(restatement.customer_mart(totals, as_of), folder, RFM_MART),
        lambda: write_table(restatement.product_mart(totals), folder, ABC_MART),
    ]
    return restatement.mart_items(*run_concurrently(totals.sparkSession, write_jobs))
