from datetime import date

import pytest

from tests.builders import column, make_df, sales
from tests.comparison import assert_same_rows
from tillmark.operators import drilldown, lines, reports, requests
from tillmark.sources.schemas import REQUESTS, SALES
from tillmark.sources.tables import read_table


def test_average_ticket_definition_differs_by_report(spark):
    columns = "sale_id sale_date quantity unit_price discount net_revenue"
    line_values = ("2024-01-05", 1, 100, "0.1", 90)
    sales_df = sales(
        spark, columns, (1, *line_values), (1, *line_values), (None, *line_values)
    )
    assert column(reports.monthly_sales(sales_df), "average_ticket") == [135]
    assert column(reports.kpis(sales_df), "average_ticket") == [90]
    assert column(drilldown.sales_measures(sales_df), "average_order_value") == [300]


def test_margins_for_fully_discounted_sale(spark):
    columns = "quantity unit_price unit_cost discount net_revenue gross_profit"
    discounted_df = sales(spark, columns, (1, 100, 60, 1, 0, -60))
    assert column(lines.with_margin_pct(discounted_df), "margin_pct") == [None]
    assert column(reports.kpis(discounted_df), "margin_pct") == [0]
    assert column(drilldown.sales_measures(discounted_df), "gross_margin") == [0]


@pytest.mark.parametrize(
    "start, end, rows",
    [
        (None, "", 3),
        ("2024-01-01", None, 2),
        (None, "2024-01-01", 1),
        ("2024-02-01", "2024-01-01", 0),
    ],
)
def test_date_bounds_are_inclusive_and_exclude_null_dates(spark, start, end, rows):
    sales_df = sales(spark, "sale_date", ("2024-01-01",), ("2024-02-01",), (None,))
    assert column(reports.kpis(sales_df, start, end), "sale_rows") == [rows]


def test_kpis_return_one_row_for_empty_input(spark):
    assert reports.kpis(sales(spark, "")).collect() == [(0, 0, 0, None, 0, 0)]


@pytest.mark.parametrize(
    "report",
    [
        lambda df: reports.kpis(df, "31/12/2024"),
        lambda df: reports.daily_sales(df, "2024-01-01", None),
        lambda df: reports.daily_sales(df, "", "2024-01-01"),
        lambda df: reports.latest_months(reports.monthly_sales(df), limit=101),
        lambda df: reports.latest_months(reports.monthly_sales(df), limit=-1),
    ],
)
def test_rejects_invalid_parameters(spark, report):
    with pytest.raises(ValueError):
        report(sales(spark, ""))


@pytest.mark.parametrize(
    "year, limit, months",
    [(None, 2, [2, 1]), (0, 12, [2, 1, 12]), (2023, 5, [12]), (None, 0, [])],
)
def test_latest_months(spark, year, limit, months):
    rows = [("2023-12-01",), ("2024-01-01",), ("2024-02-01",)]
    mart_df = reports.monthly_sales(sales(spark, "sale_date", *rows))
    latest_df = reports.latest_months(mart_df, year, limit)
    assert column(latest_df, "sale_month", "place") == months


def test_leap_day_is_compared_with_prior_year_february_28(spark):
    sales_df = sales(
        spark, "sale_date net_revenue", ("2023-02-28", 100), ("2024-02-29", 150)
    )
    summary_df = reports.revenue_summary(sales_df, date(2024, 2, 29), date(2024, 2, 29))
    assert summary_df.collect() == [(150, 1, 150, 100, 0.5)]


def test_batched_kpi_requests_match_individual_reports(spark, awkward_dir):
    sales_df = read_table(spark, awkward_dir, SALES)
    periods = [
        (None, None),
        ("2023-02-28", "2024-01-29"),
        ("2024-12-01", ""),
        ("", "2021-12-31"),
    ]
    rows = [(i, "kpis", *period) for i, period in enumerate(periods)]
    requests_df = make_df(
        spark, REQUESTS, "request_id report_name start_text end_text", *rows
    )
    expected = [
        (i, True, *reports.kpis(sales_df, *period).first())
        for i, period in enumerate(periods)
    ]
    assert_same_rows(
        requests.serve_kpi_requests(requests_df, sales_df).collect(), expected
    )


def test_enrich_sales_is_idempotent(spark, awkward_dir):
    enriched_df = lines.enrich_sales(read_table(spark, awkward_dir, SALES))
    reenriched_df = lines.enrich_sales(enriched_df)
    assert reenriched_df.dtypes == enriched_df.dtypes
    assert_same_rows(reenriched_df.collect(), enriched_df.collect())


def test_line_amounts_do_not_require_precomputed_columns(spark):
    sales_df = sales(
        spark, "quantity unit_price unit_cost discount", (2, 50, 30, "0.1")
    )
    amounts_df = lines.with_line_amounts(sales_df.drop("net_revenue", "gross_profit"))
    assert amounts_df.select("net_revenue", "gross_profit").collect() == [(90, 30)]
