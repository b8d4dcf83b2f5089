from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.awkward_data import generate_edge_case_tables
from tests.builders import add_parquet_file, column, make_records, sales, write_tables
from tests.comparison import assert_same_rows, physical_plan
from tillmark.operators import reports, rfm
from tillmark.operators.incremental import LoadBatch, pending_loads
from tillmark.plans import updates
from tillmark.plans.common import cast_decimals_to_double
from tillmark.sources.schemas import CORRECTIONS, SALES
from tillmark.sources.tables import read_table
from tillmark.year_end import LAST_DAY

CORRECTION_COLUMNS = "correction_id corrected_at is_void sale_id product_id quantity"
SALE_LINE_COLUMNS = "sale_id product_id quantity loaded_at"


def test_rerun_completes_interrupted_merge(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        fact_sales=make_records(
            SALE_LINE_COLUMNS, (1, 1, 1, "2024-01-01"), (2, 1, 2, "2024-01-01")
        ),
        sale_corrections=make_records(
            CORRECTION_COLUMNS, (1, "2024-01-01", False, 1, 1, 10)
        ),
    )
    updates.apply_sale_corrections(spark, data_dir, tmp_path / "out")
    max(
        tmp_path.glob("out/**/_SUCCESS"), key=lambda path: path.stat().st_mtime
    ).unlink()
    add_parquet_file(
        data_dir,
        CORRECTIONS.name,
        make_records(CORRECTION_COLUMNS, (2, "2024-01-02", False, 3, 1, 30)),
    )
    merged_df = updates.apply_sale_corrections(spark, data_dir, tmp_path / "out")
    assert column(merged_df, "quantity", "sale_id") == [10, 2, 30]


def test_out_of_order_replayed_and_interrupted_batches_match_full_rebuild(
    spark, awkward_dir, tmp_path
):
    sales_df = read_table(spark, awkward_dir, SALES)
    batch_1, batch_2, batch_3 = pending_loads(sales_df, ["2024-10-01", "2024-12-01"])
    updates.update_monthly_mart(
        updates.open_monthly_mart(spark, tmp_path), [batch_3, batch_1]
    )
    max(tmp_path.glob("*/*/_SUCCESS")).unlink()
    reopened_mart = updates.open_monthly_mart(spark, tmp_path)
    mart_df = updates.update_monthly_mart(
        reopened_mart, [batch_2, batch_1, batch_3, batch_2]
    )
    rebuilt_df = cast_decimals_to_double(reports.monthly_sales(sales_df))
    assert_same_rows(mart_df.drop("last_batch").collect(), rebuilt_df.collect())


def test_merged_batch_is_not_reread(spark, tmp_path):
    batch = LoadBatch(
        1, range(5), 1, sales(spark, "sale_date net_revenue", ("2024-01-01", 10))
    )
    unreadable_batch = batch._replace(
        sales=batch.sales.filter(F.raise_error("read again").isNull())
    )
    batches = [batch, unreadable_batch, batch._replace(number=2, span=range(5, 9))]
    mart_df = updates.update_monthly_mart(
        updates.open_monthly_mart(spark, tmp_path), batches
    )
    assert column(mart_df, "net_revenue") == [20]


def split_by_arrival(rows, cutoff=datetime(2024, 12, 2)):
    earlier_rows = [row for row in rows if row["loaded_at"] < cutoff]
    later_rows = [row for row in rows if row["loaded_at"] >= cutoff]
    assert earlier_rows and later_rows
    return earlier_rows, later_rows


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


@pytest.mark.parametrize(
    "update, rebuild",
    [
        (updates.monthly_sales_incremental, reports.monthly_sales),
        (updates.rfm_metrics_incremental, rfm.customer_totals),
    ],
)
def test_incremental_reruns_match_full_rebuild(spark, tmp_path, update, rebuild):
    def update_and_verify(*cutoffs):
        rebuilt_df = cast_decimals_to_double(
            rebuild(read_table(spark, data_dir, SALES))
        )
        incremental_df = update(spark, data_dir, tmp_path / "out", cutoffs)
        assert_same_rows(
            incremental_df.select(rebuilt_df.columns).collect(), rebuilt_df.collect()
        )
        return get_file_mtimes(tmp_path / "out")

    earlier_rows, later_rows = split_by_arrival(
        generate_edge_case_tables()["fact_sales"]
    )
    data_dir = write_tables(tmp_path / "in", fact_sales=earlier_rows)
    initial_mtimes = update_and_verify("2024-10-01")
    assert update_and_verify("2024-10-01", "2024-12-01") == initial_mtimes
    add_parquet_file(data_dir, "fact_sales", later_rows)
    assert (
        update_and_verify("2024-10-01", "2024-12-01")
        == update_and_verify()
        != initial_mtimes
    )


def test_late_arriving_sales_in_merged_batch_raise(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", fact_sales=make_records("loaded_at", ("2024-02-01",))
    )
    updates.monthly_sales_incremental(spark, data_dir, tmp_path / "out")
    add_parquet_file(data_dir, "fact_sales", make_records("loaded_at", ("2024-01-01",)))
    with pytest.raises(ValueError, match="already covered"):
        updates.monthly_sales_incremental(spark, data_dir, tmp_path / "out")


def test_correction_rewrites_only_affected_partition_and_rerun_is_noop(spark, tmp_path):
    def apply_corrections():
        return updates.apply_sale_corrections(spark, data_dir, tmp_path / "out")

    sale_rows = make_records(
        SALE_LINE_COLUMNS, (1, 1, 1, "2024-01-01"), (5 << 20, 1, 2, "2024-01-01")
    )
    corrections = make_records(CORRECTION_COLUMNS, (1, "2024-01-02", False, 1, 1, 10))
    data_dir = write_tables(
        tmp_path / "in", fact_sales=sale_rows, sale_corrections=corrections
    )
    initial_files = set(apply_corrections().inputFiles())
    initial_mtimes = get_file_mtimes(tmp_path / "out")
    assert (
        "Exchange" not in physical_plan(apply_corrections())
        and get_file_mtimes(tmp_path / "out") == initial_mtimes
    )
    add_parquet_file(
        data_dir,
        CORRECTIONS.name,
        make_records(CORRECTION_COLUMNS, (2, "2024-01-03", False, 5 << 20, 1, 20)),
    )
    updated_df = apply_corrections()
    assert column(updated_df, "quantity", "sale_id") == [10, 20]
    assert [
        path.split("/")[-2] for path in initial_files & set(updated_df.inputFiles())
    ] == ["part=0"]
