import re
from collections import Counter
from contextlib import nullcontext

import pytest
from pyspark.sql import functions as F

from tests.awkward_data import generate_edge_case_tables
from tests.builders import large_table_paths, make_records, write_tables
from tests.comparison import capture_executed_plans
from tillmark.operators import loading
from tillmark.plans.intake import load_warehouse
from tillmark.sources.schemas import SALES
from tillmark.sources.tables import create_local_dataframe, write_table

DAY = "2024-10-01"
SALE_LINE_COLUMNS = "sale_id sale_date customer_id product_id store_id"


def get_scan_nodes(plan):
    return [node for node in plan.split("\n\n") if "ReadSchema: " in node]


def test_rows_are_validated_once_and_only_quarantined_rows_are_reread(
    spark, awkward_dir, as_at_scale, tmp_path
):
    plans = capture_executed_plans(
        spark, lambda: load_warehouse(spark, awkward_dir, tmp_path, DAY)
    )
    (validation_plan,) = [plan for plan in plans if "LeftAnti" in plan]
    assert "fact_sales.parquet" in validation_plan
    (quarantine_plan,) = [plan for plan in plans if "held_back.parquet" in plan]
    (scan,) = get_scan_nodes(quarantine_plan)
    assert re.search(r"PartitionFilters: .*holds_back", scan)


@pytest.mark.parametrize("large", [False, True])
def test_edge_case_rows_have_expected_outcomes_and_reasons(spark, tmp_path, large):
    # Synthetic data: ID 7 exists only as a customer, and ID 8 only as a product.
    sale_rows = [(1, DAY, 7, 8, None)] * 3 + [
        (None, DAY, 7, 8, 1),
        (2, DAY, 7, 8, 1),
    ] * 2
    sale_rows += [(3, DAY, 8, 7, 1), (None,) * 5]
    corrections = [
        (1, "2024-10-02", False, 2, DAY, 98, 8, 1),
        (2, "2024-10-03", False, 2, DAY, 7, 8, 99),
        (3, "2024-10-03", True, 4, None, None, 8, None),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        fact_sales=make_records(SALE_LINE_COLUMNS, *sale_rows),
        sale_corrections=make_records(
            f"correction_id corrected_at is_void {SALE_LINE_COLUMNS}", *corrections
        ),
        sales_feed=make_records(
            "line_id header_line csv_line", (1, "no header", "no line")
        ),
        dim_customer=make_records("customer_id", (7,), (7,)),
        dim_product=make_records("product_id", (8,)),
        dim_store=make_records("store_id", (1,)),
        dim_seller=[],
    )
    with large_table_paths(spark) if large else nullcontext():
        load_warehouse(spark, data_dir, tmp_path / "out", DAY)
    loaded_df = spark.read.parquet(f"{tmp_path}/out/fact_sales.parquet")
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/held_back.parquet")
    assert loaded_df.select("sale_id", "source").collect() == [(1, "fact_sales")]
    assert not {"holds_back", "duplicates", "_copy"} & {
        *loaded_df.columns,
        *quarantine_df.columns,
    }
    assert Counter(
        quarantine_df.select("source", "sale_id", "outcome", "reasons").collect()
    ) == {
        ("fact_sales", 1, "duplicate", None): 2,
        ("fact_sales", None, "quarantined", "null_key"): 2,
        ("fact_sales", None, "duplicate", "null_key"): 1,
        ("fact_sales", 2, "superseded", None): 1,
        ("fact_sales", 2, "duplicate", None): 1,
        ("fact_sales", 3, "quarantined", "unknown_customer,unknown_product"): 1,
        ("sale_corrections", 2, "superseded", "unknown_customer"): 1,
        ("sale_corrections", 2, "quarantined", "unknown_store"): 1,
        ("sale_corrections", 4, "void", "null_key"): 1,
        ("sales_feed", None, "unreadable", "missing_column"): 1,
    }


def test_empty_load_returns_empty_summary(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", **dict.fromkeys(generate_edge_case_tables(), [])
    )
    assert load_warehouse(spark, data_dir, tmp_path / "out", DAY).collect() == []


def test_all_duplicates_of_heavily_repeated_row_are_quarantined(spark):
    rows = [(1, "loaded", 200_000), (2, "superseded", 100_000), (3, "loaded", 100_001)]
    classified_df = create_local_dataframe(
        spark, rows, "sale_id int, outcome string, duplicates bigint"
    )
    counts_df = (
        loading.quarantined_rows(classified_df)
        .groupBy("sale_id", "outcome")
        .agg(F.count("*"))
    )
    expected = [
        (sale_id, "duplicate", duplicate_count) for sale_id, _, duplicate_count in rows
    ]
    assert sorted(counts_df.collect()) == sorted([*expected, (2, "superseded", 1)])
