"""Physical plan tests for predicate pushdown, column and partition pruning, and shuffles."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparison import physical_plan
from tillmark import year_end
from tillmark.cli import discover_commands
from tillmark.operators import reports
from tillmark.plans.marts import enriched_sales
from tillmark.sources.schemas import ENRICHED_SALES
from tillmark.sources.tables import read_table

PLANS = {
    name: getattr(year_end, name, plan) for name, plan in discover_commands().items()
}


def sales_scans(df):
    return [
        node for node in physical_plan(df).split("\n\n") if "fact_sales.parquet" in node
    ]


@pytest.mark.parametrize(
    "name", ["kpis", "daily_sales", "revenue_summary", "run_rate_forecast"]
)
def test_date_filters_are_pushed_down(spark, small_dir, name):
    (scan,) = sales_scans(PLANS[name](spark, small_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(sale_date", scan)


@pytest.mark.parametrize(
    "name, columns",
    [
        ("top_products", "product_id quantity net_revenue"),
        ("growth_mom", "sale_date product_id quantity unit_price"),
        ("daily_prior_periods", "sale_date store_id quantity unit_price"),
        ("linear_trend", "sale_date product_id quantity unit_price"),
        ("new_customers", "customer_id store_id"),
        ("cohort_index", "sale_date customer_id"),
        ("customer_retention", "sale_date customer_id store_id"),
        ("approx_distinct_buyers", "sale_date customer_id store_id"),
    ],
)
def test_sales_are_scanned_once_with_column_pruning(spark, small_dir, name, columns):
    (scan,) = sales_scans(PLANS[name](spark, small_dir))
    assert re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2]) == columns.split()


def test_date_range_prunes_enriched_sales_year_partitions(spark, small_dir, tmp_path):
    enriched_sales(spark, small_dir, tmp_path)
    report_df = reports.kpis(
        read_table(spark, tmp_path, ENRICHED_SALES), "2024-03-01", "2024-03-31"
    )
    assert re.search(
        r"PartitionFilters: .*sale_year#\d+ >= 2024", physical_plan(report_df)
    )


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir):
    assert "TakeOrderedAndProject" in physical_plan(
        PLANS["top_products"](spark, small_dir)
    )
    assert "100, Partial" in physical_plan(
        PLANS["top_product_requests"](spark, small_dir)
    )


@pytest.mark.parametrize(
    "name", ["seasonality_index", "growth_yoy", "revenue_ytd", "promotion_impact"]
)
def test_sales_are_aggregated_before_joining_large_product_dimension(
    spark, small_dir, as_at_scale, monkeypatch, name
):
    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    plans = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(physical_plan(PLANS[name](spark, small_dir)))
    before_shuffle = re.findall(
        r"fact_sales\.parquet(.*?)\) Exchange", "".join(plans), re.DOTALL
    )
    assert before_shuffle and all(
        "partial_sum" in fragment for fragment in before_shuffle
    )
