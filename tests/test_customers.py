from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import calendar, column, make_df, sales
from tests.comparison import assert_same_rows, run_sql
from tillmark.operators import cohorts, customers, rfm
from tillmark.operators.filters import filter_date_range
from tillmark.plans.customers import approx_distinct_buyers
from tillmark.plans.segments import approx_rfm_scores
from tillmark.sources.schemas import CUSTOMERS, RFM_MART, SALES
from tillmark.sources.tables import read_table, create_local_dataframe


@pytest.mark.parametrize(
    "values, scores",
    [
        (range(1, 11), [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]),
        (range(1, 7), [1, 1, 2, 3, 4, 5]),
        ([1, 1, 1, 1, 1, 1, 2, 3, 4, 5], [1, 1, 1, 1, 1, 1, 4, 4, 5, 5]),
        ([4], [1]),
    ],
)
def test_quintile_scores(spark, values, scores):
    rows = [(value, value, value) for value in values]
    metrics = create_local_dataframe(
        spark, rows, "recency int, frequency bigint, monetary bigint"
    )
    scored = (
        rfm.rfm_scores(metrics)
        .orderBy("monetary")
        .select("r_score", "f_score", "m_score")
    )
    assert scored.collect() == [(6 - score, score, score) for score in scores]


def test_rfm_metrics_accepts_custom_column_names(spark):
    rows = [(1, date(2024, 1, 1), 10, 1), (1, date(2024, 1, 21), 5, 2)]
    transactions = create_local_dataframe(
        spark, rows, "buyer int, day date, paid int, receipt int"
    )
    metrics = rfm.rfm_metrics(
        transactions, "2024-01-31", "buyer", "day", "paid", "receipt"
    )
    assert metrics.collect() == [(1, 10, 2, 15)]


def test_backfilled_segments_match_point_in_time_mart(spark, awkward_dir):
    sales_df = read_table(spark, awkward_dir, SALES)
    columns = ["customer_id", *rfm.MEASURES, "segment"]
    backfill = rfm.segments_as_of(sales_df, ["2024-12-31", "2023-02-28", "2024-01-29"])
    mart = rfm.customer_mart(
        filter_date_range(sales_df, end="2024-01-29"), "2024-01-29"
    )
    snapshot = backfill.where(F.col("as_of") == "2024-01-29")
    assert_same_rows(
        snapshot.select(*columns).collect(), mart.select(*columns).collect()
    )


def test_segment_summary_uses_mart_segments_and_sales_metrics(spark):
    mart = make_df(
        spark, RFM_MART, "customer_id frequency monetary segment", (1, 99, 99, "Leais")
    )
    sales_df = sales(
        spark, "customer_id sale_id net_revenue", (1, 1, 10), (1, 2, 20), (2, 3, 5)
    )
    assert rfm.segment_summary(mart, sales_df).collect() == [("Leais", 1, 30, 2)]
    assert rfm.segment_summary(mart.drop("segment"), sales_df).collect() == []


def test_active_status_matches_any_customer_record_case_insensitively(spark):
    statuses = [
        (1, "ATIVO"),
        (1, "ativo"),
        (2, None),
        (2, "Ativo"),
        (3, "Ativo "),
        (5, "Ativo"),
    ]
    customers_df = make_df(spark, CUSTOMERS, "customer_id status", *statuses)
    sales_df = sales(
        spark, "customer_id quantity unit_price", *((i, 1, 10) for i in range(1, 5))
    )
    assert customers.active_customers(sales_df, customers_df).collect() == [(2,)]
    assert customers.revenue_per_customer(sales_df, customers_df).collect() == [
        (2, 40, 20)
    ]


def test_new_customers_counts_month_to_date_signups(spark):
    signups = enumerate(["2024-02-29", "2024-03-01", "2024-03-15", "2024-03-16"])
    customers_df = make_df(spark, CUSTOMERS, "customer_id signup_date", *signups)
    sales_df = sales(spark, "customer_id", *zip(range(4)))
    assert customers.new_customers(sales_df, customers_df, "2024-03-15").collect() == [
        (4, 2)
    ]


def test_cohort_index_counts_month_boundaries(spark):
    sales_df = sales(
        spark, "customer_id sale_date", (1, "2024-01-31"), (1, "2024-02-01")
    )
    assert column(cohorts.cohort_index(sales_df), "cohort_index", "month_start") == [
        0,
        1,
    ]


def test_retention_counts_returning_customers_while_ratio_counts_all(spark):
    january, february = "2024-01-10", "2024-02-10"
    rows = [(1, january), (2, january), (2, february), (3, february)]
    sales_df = sales(spark, "customer_id sale_date", *rows)
    days = calendar(spark, "2024-01-01", 60)
    ratio = cohorts.retention_ratio(sales_df, days, february)
    assert column(ratio, "retention_ratio", "month_start") == [0, 1]
    assert column(
        cohorts.customer_retention(sales_df, days), "retention", "month_start"
    ) == [0, 0.5]


def test_lifetime_value(spark):
    rows = [(1, "2024-01-01", 1, 60), (1, "2024-05-01", 1, 40), (2, None, 1, 100)]
    sales_df = sales(spark, "customer_id sale_date quantity unit_price", *rows)
    values = column(
        customers.customer_lifetime_value(sales_df), "lifetime_value", "customer_id"
    )
    assert values == pytest.approx([720, 0])


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_approx_quintile_rank_error_is_within_half_a_percent(spark, request, folder):
    scored = approx_rfm_scores(spark, request.getfixturevalue(folder)).toPandas()
    assert scored.r_score.isna().equals(scored.recency.isna())
    ascending_scores = dict(
        zip(rfm.MEASURES, [6 - scored.r_score, scored.f_score, scored.m_score])
    )
    for measure, score in ascending_scores.items():
        values = scored[measure]
        assert score.groupby(values).nunique().max() == 1
        for quintile, fraction in enumerate(rfm.QUINTILE_EDGES, start=1):
            lower_bound = np.nanquantile(values, fraction - 0.005, method="lower")
            upper_bound = np.nanquantile(values, fraction + 0.005, method="higher")
            assert (score[values <= lower_bound] <= quintile).all()
            assert (score[values > upper_bound] > quintile).all()


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir", "unsold_dir"])
def test_approx_distinct_buyers_error_is_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, sales_rows = run_sql(
        data_dir, "SELECT store_id, sale_date, customer_id FROM fact_sales"
    )
    buyers = {}
    for store, day, customer in sales_rows:
        if None not in (store, day, customer):
            for store_key in (store, None):
                buyers.setdefault(store_key, {}).setdefault(
                    day.replace(day=1), set()
                ).add(customer)
    estimates = approx_distinct_buyers(spark, data_dir).collect()
    assert len(estimates) == sum(map(len, buyers.values()))
    for store, month, *counts in estimates:
        for start, count in zip((month, month.replace(month=1), date.min), counts):
            monthly_ids = [
                ids for period, ids in buyers[store].items() if start <= period <= month
            ]
            exact = len(set().union(*monthly_ids))
            assert abs(count - exact) <= max(2, 0.05 * exact)
