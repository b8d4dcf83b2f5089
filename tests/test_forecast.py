from datetime import date

import numpy as np
import pandas as pd
import pytest
from dateutil.easter import easter
from pyspark.sql import functions as F

from tests.builders import (
    column,
    consecutive_dates,
    make_df,
    make_records,
    sales,
    write_tables,
)
from tillmark.models import forecast
from tillmark.models.holidays import GOOD_FRIDAY, brazilian_holidays
from tillmark.models.seasonal_fit import fit_series
from tillmark.plans import forecasts
from tillmark.sources.schemas import HOLIDAYS
from tillmark.sources.tables import read_table, create_local_dataframe

HISTORY_DAYS = 1096
DAYS = consecutive_dates("2022-01-01", HISTORY_DAYS + 90)
DAY_INDEX = np.arange(len(DAYS))
WEEKDAY_EFFECTS = np.array([-0.2, -0.1, -0.1, 0.0, 0.2, 0.4, -0.2])
SEASONALITY = WEEKDAY_EFFECTS[[day.weekday() for day in DAYS]] + 0.25 * np.sin(
    2 * np.pi * DAY_INDEX / 365.25
)
HOLIDAY_ROWS = [(date(year, 2, 2), "feast") for year in range(2022, 2026)]
IS_HOLIDAY = np.array([(day, "feast") in HOLIDAY_ROWS for day in DAYS])
NOISE = 1 + 0.02 * np.random.default_rng(0).standard_normal(len(DAYS))
TRENDING_SERIES = (1000 + 1.5 * DAY_INDEX) * (1 + SEASONALITY - 0.4 * IS_HOLIDAY)


@pytest.fixture
def holidays(spark):
    return make_df(spark, HOLIDAYS, "holiday_date holiday_name", *HOLIDAY_ROWS)


def make_series_df(spark, **values):
    rows = [
        (name, day, float(y)) for name, ys in values.items() for day, y in zip(DAYS, ys)
    ]
    return create_local_dataframe(spark, rows, "name string, ds date, y double")


def run_forecasts(series_df, holidays, **options):
    model = forecast.fit_forecast(series_df, holidays, ["name"], **options)
    predictions = forecast.forecast(model, holidays).select(
        "name", "ds", *forecast.PREDICTION_COLUMNS
    )
    return dict(list(predictions.toPandas().sort_values("ds").groupby("name")))


def assert_ordered_intervals(predictions):
    assert np.isfinite(predictions[list(forecast.PREDICTION_COLUMNS)]).all(axis=None)
    assert predictions.yhat.between(
        predictions.yhat_lower, predictions.yhat_upper
    ).all()


@pytest.mark.parametrize(
    "mode, truth",
    [
        ("multiplicative", TRENDING_SERIES),
        (
            "multiplicative",
            (1000 + np.minimum(2 * DAY_INDEX, 1500 - 0.5 * DAY_INDEX))
            * (1 + SEASONALITY),
        ),
        ("additive", 1000 + DAY_INDEX + 600 * (SEASONALITY - IS_HOLIDAY)),
    ],
    ids=["growing", "bending", "additive"],
)
def test_forecast_extrapolates_synthetic_signal(spark, holidays, mode, truth):
    observed = truth * NOISE
    series_df = make_series_df(spark, a=observed[:HISTORY_DAYS])
    predictions = run_forecasts(series_df, holidays, seasonality_mode=mode)["a"]
    assert list(predictions.ds) == DAYS[HISTORY_DAYS:]
    assert_ordered_intervals(predictions)
    assert np.abs(predictions.yhat / truth[HISTORY_DAYS:] - 1).max() < 0.04
    covered = (predictions.yhat_lower <= observed[HISTORY_DAYS:]) & (
        observed[HISTORY_DAYS:] <= predictions.yhat_upper
    )
    assert 0.65 < covered.mean() < 0.95


@pytest.mark.parametrize(
    "days", [DAY_INDEX[:365], DAY_INDEX[:379], DAY_INDEX[:380], DAY_INDEX[:1089:11]]
)
def test_recovers_yearly_seasonality_from_short_and_sparse_histories(days):
    values = 1000 * (1 + 0.3 * np.sin(2 * np.pi * days / 365.25)) * NOISE[days]
    (fit,) = fit_series([(days, values)], {}, True, 0.05)
    assert fit["amplitudes"][0] == pytest.approx(0.3, abs=0.02)


def test_seasonal_amplitude_changes_smoothly_with_history_length():
    histories = [
        (DAY_INDEX[:length], (TRENDING_SERIES * NOISE)[:length])
        for length in range(40, 420)
    ]
    amplitudes = [fit["amplitudes"][0] for fit in fit_series(histories, {}, True, 0.05)]
    assert min(amplitudes) > 0 and np.abs(np.diff(amplitudes)).max() < 0.05


def test_forecast_scales_with_input_and_is_independent_of_other_series(spark, holidays):
    history = (TRENDING_SERIES * NOISE)[:HISTORY_DAYS]
    single_result = run_forecasts(make_series_df(spark, a=history), holidays)
    batch_df = make_series_df(
        spark, double=2 * history, a=history, other=NOISE
    ).orderBy(F.rand(1))
    batch_result = run_forecasts(batch_df, holidays)
    np.testing.assert_array_equal(batch_result["a"].yhat, single_result["a"].yhat)
    np.testing.assert_allclose(batch_result["double"].yhat, 2 * single_result["a"].yhat)


def test_short_sparse_and_degenerate_series_have_bounded_forecasts(spark, holidays):
    heavy_tailed = np.random.default_rng(1).standard_cauchy(HISTORY_DAYS)
    sparse_df = make_series_df(spark, sparse=heavy_tailed).where(
        F.dayofyear("ds") % 40 == 0
    )
    series_df = make_series_df(
        spark, one=[5], two=[1, 5], zero=[0] * 50, losses=[-3] * 20, wild=heavy_tailed
    )
    results = run_forecasts(series_df.union(sparse_df), holidays)
    assert set(results) == {"two", "zero", "losses", "wild", "sparse"}
    for predictions in results.values():
        assert_ordered_intervals(predictions)
        assert predictions.yhat.abs().max() < np.abs(heavy_tailed).max()
    assert results["two"].yhat.between(1, 5).all() and (results["zero"].yhat == 0).all()
    np.testing.assert_allclose(results["losses"].yhat, -3, rtol=1e-4)


def test_demand_counts_days_without_sales_as_zero(spark, holidays):
    daily_rows = [(1, day, 4) for day in DAYS[:200]]
    saturday_rows = [
        (key, day, 7) for key in (2, 3) for day in DAYS[:200] if day.weekday() == 5
    ]
    edge_case_rows = [
        (4, DAYS[100], -5),
        (5, DAYS[199], 2),
        (6, None, 1),
        (None, DAYS[0], 1),
    ]
    sales_df = sales(
        spark,
        "product_id sale_date quantity",
        *daily_rows,
        *saturday_rows,
        *edge_case_rows,
    )
    demand = (
        forecast.demand_forecast(sales_df, holidays, 30).toPandas().sort_values("ds")
    )
    by_product = dict(list(demand.groupby("product_id")))
    history_stats = {
        key: tuple(group.iloc[0, 2:4]) for key, group in by_product.items()
    }
    assert history_stats == {
        1: (200, 800),
        2: (200, 203),
        3: (200, 203),
        4: (100, -5),
        5: (1, 2),
    }
    assert all(list(group.ds) == DAYS[200:230] for group in by_product.values())
    assert_ordered_intervals(demand)
    assert demand.yhat_lower.min() == 0
    np.testing.assert_allclose(by_product[1].yhat, 4, rtol=0.01)
    np.testing.assert_allclose(by_product[5].yhat, 2, rtol=0.01)
    np.testing.assert_array_equal(by_product[2].yhat, by_product[3].yhat)
    expected = [7 * (day.weekday() == 5) for day in DAYS[200:230]]
    np.testing.assert_allclose(by_product[2].yhat, expected, atol=0.1)


def least_squares_rmse(train_pdf, test_pdf, holiday_dates):
    """Return the RMSE of an OLS fit with a linear trend, weekdays, ten harmonics and a holiday flag."""

    def build_design_matrix(pdf):
        x = np.array([day.toordinal() for day in pdf.ds])
        angles = np.outer(x, np.arange(1, 11)) * 2 * np.pi / 365.25
        seasonal_terms = [np.eye(7)[x % 7], np.sin(angles), np.cos(angles)]
        return np.column_stack(
            [x - DAYS[0].toordinal(), *seasonal_terms, pdf.ds.isin(holiday_dates)]
        )

    coefficients = np.linalg.lstsq(build_design_matrix(train_pdf), train_pdf.y)[0]
    return np.sqrt(
        np.mean((build_design_matrix(test_pdf) @ coefficients - test_pdf.y) ** 2)
    )


def test_model_outperforms_least_squares_baseline_on_sample_data(spark, large_dir):
    holiday_dates = column(read_table(spark, large_dir, HOLIDAYS), "holiday_date")
    fitted = forecasts.forecast_components(spark, large_dir).toPandas().dropna()
    holdout = forecasts.forecast_backtest(spark, large_dir).toPandas()
    for train_pdf, test_pdf in [
        (fitted, fitted),
        (fitted[fitted.ds < holdout.ds.min()], holdout),
    ]:
        rmse = np.sqrt(np.mean((test_pdf.yhat - test_pdf.y) ** 2))
        assert rmse < least_squares_rmse(train_pdf, test_pdf, holiday_dates)
    np.testing.assert_allclose(
        holdout.mape, 100 * np.abs(holdout.yhat / holdout.y - 1).mean()
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_components_reconstruct_forecast(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    components = forecasts.forecast_components(spark, data_dir).toPandas()
    effects = (
        components.weekly_effect + components.yearly_effect + components.holiday_effect
    )
    np.testing.assert_allclose(
        components.yhat, components.trend * (1 + effects), equal_nan=False
    )
    weekly = components.groupby(pd.to_datetime(components.ds).dt.weekday).weekly_effect
    assert weekly.nunique().max() == 1 and abs(weekly.first().mean()) < 1e-12
    is_holiday = components.ds.isin(
        column(read_table(spark, data_dir, HOLIDAYS), "holiday_date")
    )
    assert (
        not components.holiday_effect[~is_holiday].any()
        and components.holiday_effect[is_holiday].any()
    )
    assert components.y.isna().sum() == 90


def test_holdout_data_does_not_leak_into_training(spark, holidays):
    history = (TRENDING_SERIES * NOISE)[:400]
    series_df = make_series_df(
        spark, real=history, zeroed=np.r_[history[:310], np.zeros(90)]
    )
    backtest = (
        forecast.forecast_backtest(series_df, holidays, ["name"])
        .toPandas()
        .sort_values("ds")
    )
    (_, real), (_, zeroed) = backtest.groupby("name")
    assert list(real.ds) == DAYS[310:400]
    np.testing.assert_array_equal(real.yhat, zeroed.yhat)
    assert zeroed.mape.isna().all() and real.mape.notna().all()


def test_accuracy_metrics_identify_store_with_level_shift(spark, tmp_path):
    history = (TRENDING_SERIES * NOISE)[:800]
    revenue_by_store = {1: history, 2: np.r_[history[:710], history[710:] / 2]}
    rows = [
        (store, day, y)
        for store, ys in revenue_by_store.items()
        for day, y in zip(DAYS, ys)
    ]
    data_dir = write_tables(
        tmp_path,
        fact_sales=make_records("store_id sale_date net_revenue", *rows),
        dim_holiday=make_records("holiday_date holiday_name", *HOLIDAY_ROWS),
    )
    stable, halved = sorted(
        forecasts.store_forecast_accuracy(spark, data_dir).collect()
    )
    assert stable.held_out_days == halved.held_out_days == 90
    assert stable.weighted_error_pct < 3 and stable.coverage > 0.65
    assert halved.bias_pct == pytest.approx(100, abs=3) and halved.coverage == 0


def test_saved_model_versions_reproduce_fitted_forecasts(spark, small_dir, tmp_path):
    predictions = forecasts.forecast_from_saved_model(
        spark, small_dir, tmp_path, "2024-09-30"
    ).toPandas()
    assert list(predictions.groupby("model_version").size().items()) == [
        (1, 30),
        (2, 30),
    ]
    assert (predictions.yhat == predictions.yhat_before_save).all()
    forecasts.revenue_forecast(spark, small_dir, tmp_path, seasonality_mode="additive")

    model_dir = f"{tmp_path}/{forecasts.REVENUE_MODEL}"
    holidays = read_table(spark, small_dir, HOLIDAYS)
    v1_forecast_df = forecast.forecast(
        forecast.load_forecast_model(spark, model_dir, 1), holidays
    )
    first_week = predictions[predictions.model_version == 1].sort_values("ds")[:7]
    assert column(forecast.forecast_horizon(v1_forecast_df, 7), "yhat", "ds") == list(
        first_week.yhat
    )
    assert first_week.trained_through.max() <= date(2024, 9, 30)
    assert column(forecast.load_forecast_model(spark, model_dir), "multiplicative") == [
        False
    ]
    with pytest.raises(FileNotFoundError, match="version=4"):
        forecast.load_forecast_model(spark, model_dir, 4)


def test_saved_models_serve_requests_without_sales_data(spark, small_dir, tmp_path):
    forecast_df = forecasts.revenue_forecast(spark, small_dir, tmp_path)
    model_dir = f"{tmp_path}/{forecasts.REVENUE_MODEL}"
    paths_before = set(tmp_path.rglob("*"))
    served_df = forecasts.serve_forecasts(spark, model_dir).select(forecast_df.columns)
    assert sorted(served_df.collect()) == sorted(forecast_df.collect())

    requests_df = create_local_dataframe(
        spark, [(1, 7, 30), (2, 1, 2), (3, None, 0)], forecast.REQUEST_SCHEMA
    )
    responses = (
        forecast.serve_forecast_requests(requests_df, model_dir)
        .orderBy("request_id", "ds")
        .collect()
    )
    assert [row.status for row in responses] == [
        "unknown_version",
        "ok",
        "ok",
        "bad_periods",
    ]
    assert responses[0] == (1, None, "unknown_version", *[None] * 5)
    assert [row.yhat for row in responses[1:3]] == column(forecast_df, "yhat", "ds")[:2]
    assert set(tmp_path.rglob("*")) == paths_before
    no_model_df = forecasts.serve_forecasts(spark, f"{tmp_path}/none")
    assert column(no_model_df, "status") == ["unknown_version"]


def test_replenishment_plan_compares_stock_with_forecast_demand(spark, tmp_path):
    units = np.round(1000 + DAY_INDEX + 600 * SEASONALITY)
    sales_rows = [
        (1, day, int(y), 2) for day, y in zip(DAYS[:HISTORY_DAYS], units * NOISE)
    ]
    sales_rows += [
        (1, DAYS[HISTORY_DAYS - 1], 0, 4),
        (2, DAYS[HISTORY_DAYS - 1], 5, None),
        (4, None, 1, 1),
    ]
    stock_rows = [
        (1, 1, DAYS[0], 999),
        (1, 1, DAYS[9], 100),
        (1, 1, DAYS[9], 300),
        (1, 2, DAYS[5], 50),
    ]
    stock_rows += [(1, 2, DAYS[7], None), (1, None, DAYS[7], 9), (3, 1, DAYS[0], -8)]
    data_dir = write_tables(
        tmp_path,
        fact_sales=make_records("product_id sale_date quantity unit_cost", *sales_rows),
        fact_inventory=make_records(
            "product_id store_id snapshot_date stock_value", *stock_rows
        ),
    )
    demand_df = forecasts.product_demand_forecast(spark, data_dir).where(
        "product_id = 1"
    )
    forecast_units = np.array(column(demand_df, "yhat", "ds"))
    np.testing.assert_allclose(
        forecast_units, units[HISTORY_DAYS : HISTORY_DAYS + 30], rtol=0.03
    )

    regular, missing_cost, unsold = sorted(
        forecasts.replenishment_plan(spark, data_dir).collect()
    )
    cost = 3 * forecast_units.sum()
    assert regular[:4] == (1, 250, DAYS[5], 3)
    assert regular[4:] == pytest.approx(
        (forecast_units.sum(), cost, cost - 250, 30 * 250 / cost)
    )
    assert missing_cost == (
        2,
        0,
        None,
        None,
        pytest.approx(150, rel=0.01),
        None,
        None,
        None,
    )
    assert unsold == (3, -8, DAYS[0], None, 0, 0, 8, None)


def test_each_store_forecast_starts_after_its_last_sale_date(spark, tmp_path):
    history_lengths = {1: 30, 2: 10, 3: 1, None: 30}
    rows = [
        (store, day, 10)
        for store, length in history_lengths.items()
        for day in DAYS[:length]
    ]
    data_dir = write_tables(
        tmp_path, fact_sales=make_records("store_id sale_date net_revenue", *rows)
    )
    predictions = (
        forecasts.forecast_by_store(spark, data_dir, periods=1)
        .orderBy("store_id")
        .collect()
    )
    assert [row[:3] for row in predictions] == [(1, DAYS[30], 30), (2, DAYS[10], 10)]


@pytest.mark.parametrize(
    "plan",
    [
        forecasts.revenue_forecast,
        forecasts.forecast_backtest,
        forecasts.forecast_components,
        forecasts.forecast_from_saved_model,
        forecasts.product_demand_forecast,
    ],
)
@pytest.mark.parametrize("days", [0, 1])
def test_insufficient_history_returns_no_rows(spark, tmp_path, plan, days):
    data_dir = write_tables(
        tmp_path, fact_sales=make_records("sale_date", (None,), *zip(DAYS[:days]))
    )
    assert plan(spark, data_dir).collect() == []


def test_rejects_invalid_forecast_parameters(spark, holidays):
    series_df = make_series_df(spark, a=[1, 2])
    with pytest.raises(ValueError, match="seasonality_mode"):
        forecast.fit_forecast(series_df, holidays, seasonality_mode="weekly")
    with pytest.raises(ValueError, match="periods"):
        forecast.forecast(forecast.fit_forecast(series_df, holidays), holidays, 0)


def test_brazilian_holidays(spark):
    holidays = brazilian_holidays(spark, 1900, 2199)
    good_fridays = column(
        holidays.where(F.col("holiday_name") == GOOD_FRIDAY), "holiday_date"
    )
    assert len(good_fridays) == 300
    assert {(easter(day.year) - day).days for day in good_fridays} == {2}
    counts = dict(holidays.groupBy(F.year("holiday_date")).count().collect())
    assert (counts[2023], counts[2024]) == (9, 10)
