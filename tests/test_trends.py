from datetime import date

import pytest

from tests.builders import calendar, column, sales
from tillmark.operators import trends
from tillmark.sources.schemas import SELLERS

parametrize_grouping = pytest.mark.parametrize("by", [[], ["seller_id"]])


def make_seller_sales(spark, revenue_by_date):
    rows = [(1, day, 1, amount) for day, amount in revenue_by_date.items()]
    return sales(spark, "seller_id sale_date quantity unit_price", *rows)


@parametrize_grouping
def test_mom_growth_across_month_without_sales(spark, by):
    sales_df = make_seller_sales(spark, {"2024-01-10": 100, "2024-03-10": 150})
    series_df = trends.revenue_series(sales_df, calendar(spark, "2024-01-01", 91), by)
    assert column(trends.growth_mom(series_df, by), "growth", "month_start") == [
        0,
        -1,
        0,
    ]


@parametrize_grouping
def test_running_totals_across_year_boundary(spark, by):
    sales_df = make_seller_sales(spark, {"2023-12-31": 10, "2024-01-01": 5})
    series_df = trends.revenue_series(
        sales_df, calendar(spark, "2023-12-30", 4), by, "day"
    )
    totals_df = trends.with_cumulative_revenue(
        trends.revenue_ytd(series_df, by, "day"), by, "day"
    )
    assert column(totals_df, "ytd_revenue", "cal_date") == [0, 10, 5, 5]
    assert column(totals_df, "cumulative_revenue", "cal_date") == [0, 10, 15, 15]


def test_prior_period_lookup_clamps_to_month_end(spark):
    sales_df = make_seller_sales(
        spark, {"2023-02-28": 1, "2024-01-29": 2, "2024-02-29": 3}
    )
    series_df = trends.revenue_series(
        sales_df, calendar(spark, "2023-01-01", 460), grain="day"
    )
    series_df = trends.previous_month_revenue(series_df, grain="day")
    prior_revenue = {
        row[0]: row[2:]
        for row in trends.previous_year_revenue(series_df, grain="day").collect()
    }
    assert prior_revenue[date(2024, 2, 29)] == (2, 1)
    assert [prior_revenue[date(2024, 3, day)][0] for day in (28, 29, 30, 31)] == [
        0,
        3,
        3,
        3,
    ]


@parametrize_grouping
def test_run_rate_excludes_and_trend_includes_days_without_sales(spark, by):
    sales_df = make_seller_sales(spark, {"2024-03-01": 30, "2024-03-03": 60})
    assert column(
        trends.run_rate_forecast(sales_df, "2024-03-03", by), "forecast_revenue"
    ) == [1350]
    trend_df = trends.linear_trend(sales_df, calendar(spark, "2024-03-01", 3), by)
    assert column(trend_df, "trend_value") == [45]


def test_run_rate_uses_31_day_window(spark):
    sales_df = make_seller_sales(
        spark, {"2024-02-29": 99, "2024-03-01": 10, "2024-03-31": 20, "2024-04-01": 99}
    )
    assert trends.run_rate_forecast(sales_df, "2024-03-31").collect() == [(2, 15, 450)]


def test_single_day_trend_equals_its_revenue(spark):
    trend_df = trends.linear_trend(
        make_seller_sales(spark, {"2024-03-01": 30}), calendar(spark, "2024-03-01", 1)
    )
    assert trend_df.collect() == [(0, 30, 30)]


def test_empty_calendar_returns_empty_series(spark):
    sales_df = make_seller_sales(spark, {"2024-03-01": 30})
    sellers_df = sales_df.select("seller_id")
    empty_calendar_df = calendar(spark, "2024-03-01", 0)
    assert (
        trends.revenue_series(
            sales_df, empty_calendar_df, ["seller_id"], members=sellers_df
        ).collect()
        == []
    )


def test_seasonality_aggregates_across_years(spark):
    sales_df = make_seller_sales(
        spark, {"2023-01-05": 10, "2024-01-05": 20, "2024-07-05": 10}
    )
    seasonality_df = trends.seasonality_index(sales_df)
    assert column(seasonality_df, "seasonality_index", "month_of_year") == [1.5, 0.5]
