"""End-to-end tests for the ETL, training, refresh and dashboard jobs."""

from datetime import date

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.builders import add_parquet_file, column, make_records, write_tables
from tests.comparison import assert_same_rows
from tillmark.models import clustering, forecast
from tillmark.operators import abc_analysis
from tillmark.plans import (
    anomalies,
    dashboard,
    forecasts,
    marts,
    products,
    refresh,
    reports,
    segments,
    training,
)
from tillmark.sources.star import load_marts, load_star, write_marts, write_star
from tillmark.sources.tables import read_table


def fail(*_):
    raise OSError("disk full")


def test_csv_and_parquet_produce_identical_marts(spark, small_dir, tmp_path):
    write_star(load_star(spark, small_dir), tmp_path / "star", "csv")
    marts.build_marts(
        spark, tmp_path / "star", tmp_path / "csv", "csv", "csv", "2024-06-30"
    )
    marts.build_marts(spark, small_dir, tmp_path / "parquet", as_of="2024-06-30")
    pairs = zip(
        load_marts(spark, tmp_path / "csv"), load_marts(spark, tmp_path / "parquet")
    )
    for csv_df, parquet_df in pairs:
        assert csv_df.dtypes == parquet_df.dtypes
        assert_same_rows(csv_df.collect(), parquet_df.collect())


def test_reports_use_exported_marts_without_sales_data(
    spark, small_dir, unsold_dir, tmp_path
):
    counts_df = marts.build_marts(spark, small_dir, tmp_path / "marts")
    export_dir = tmp_path / "export"
    write_marts(load_marts(spark, tmp_path / "marts"), export_dir, "csv")
    assert (
        reports.monthly_report(spark, unsold_dir, export_dir, year=2023).count() == 12
    )
    report_rows = segments.segment_distribution(spark, unsold_dir, export_dir).collect()
    report_rows += products.abc_distribution(spark, unsold_dir, export_dir).collect()
    assert_same_rows(
        report_rows, counts_df.filter("section != 'mart'").drop("section").collect()
    )


def test_rerun_overwrites_mart(spark, small_dir, unsold_dir, tmp_path):
    assert marts.monthly_sales(spark, small_dir, tmp_path).count() == 36
    assert marts.monthly_sales(spark, unsold_dir, tmp_path).count() == 0


def test_etl_writes_nothing_if_input_table_is_missing(spark, tmp_path):
    tables = generate_edge_case_tables()
    del tables["dim_seller"]
    with pytest.raises(marts.StageFailed, match="extract.*dim_seller"):
        marts.build_marts(
            spark, write_tables(tmp_path / "in", **tables), tmp_path / "out"
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("plan", [marts.build_marts, marts.enriched_sales])
@pytest.mark.parametrize(
    "target", ["", "in", "in/fact_sales.parquet", "in/fact_sales.parquet/x"]
)
def test_rejects_output_path_overlapping_input(spark, tmp_path, plan, target):
    data_dir = write_tables(tmp_path / "in", fact_sales=[])
    with pytest.raises(ValueError, match="over the input"):
        plan(spark, data_dir, tmp_path / target)


def test_training_saves_all_models_and_outputs(spark, small_dir, tmp_path):
    report_df = training.train_models(spark, small_dir, tmp_path, output_format="csv")
    summaries = {row.model: row for row in report_df.collect()}
    for name, table in training.MODEL_OUTPUTS.items():
        summary = summaries[name]
        assert summary.status == "ok" and 0 < summary.fit_measure < 1
        assert summary.output_rows == (90 if name == "forecast" else summary.input_rows)
        assert summary.output_rows == read_table(spark, tmp_path, table, "csv").count()
    assert forecast.load_forecast_model(spark, f"{tmp_path}/revenue_model").count() == 1
    cluster_model = clustering.load_cluster_model(
        spark, f"{tmp_path}/cluster_model.parquet"
    )
    assert len(cluster_model.centres) == 5


def test_training_continues_after_model_failure(spark, tmp_path, monkeypatch):
    rows = make_records(
        "customer_id sale_date", (1, "2024-01-01"), (2, "2024-01-02"), (3, None)
    )
    monkeypatch.setattr(forecast, "fit_forecast", fail)
    assert training.train_models(
        spark, write_tables(tmp_path, fact_sales=rows)
    ).collect() == [
        ("forecast", "failed", 2, 0, None),
        ("clusters", "failed", 2, 0, None),
        ("anomalies", "ok", 2, 2, 0),
    ]


def test_invalid_holiday_table_fails_only_forecast_model(spark, tmp_path):
    rows = make_records(
        "customer_id sale_date", *((day, f"2024-01-0{day}") for day in range(1, 8))
    )
    (tmp_path / "dim_holiday.csv").write_text("holiday_date\n2024-01-01\n")
    report_df = training.train_models(spark, write_tables(tmp_path, fact_sales=rows))
    assert [row[:3] for row in report_df.collect()] == [
        ("forecast", "failed", 7),
        ("clusters", "ok", 7),
        ("anomalies", "ok", 7),
    ]


def test_jobs_default_to_current_date(spark, tmp_path):
    days = [date(2001, 1, 1), date.today()]
    data_dir = write_tables(
        tmp_path, fact_sales=make_records("customer_id sale_date", *enumerate(days))
    )
    assert column(reports.kpis(spark, data_dir), "sale_rows") == [2]
    assert column(reports.daily_sales(spark, data_dir), "sale_day") == [str(days[1])]
    recency = column(segments.rfm_metrics(spark, data_dir), "recency", "customer_id")
    assert recency == [(days[1] - days[0]).days, 0]


def test_resumed_refresh_matches_uninterrupted_refresh(spark, small_dir, tmp_path):
    resumed = refresh.run_staged_refresh(
        spark, small_dir, tmp_path / "resumed"
    ).collect()
    uninterrupted = refresh.full_refresh(
        spark, small_dir, tmp_path / "unbroken"
    ).collect()
    assert len(resumed) == 7
    assert {(row.step, row.written_in_run) for row in resumed} == {
        ("marts", 1),
        ("models", 2),
    }
    assert_same_rows(uninterrupted, [(*row[:3], 1) for row in resumed])
    for table in training.MODEL_OUTPUTS.values():
        outputs = [
            read_table(spark, tmp_path / run, table) for run in ("resumed", "unbroken")
        ]
        assert_same_rows(*(df.collect() for df in outputs))
    rerun = refresh.run_refresh(spark, small_dir, str(tmp_path / "resumed"), None)
    assert rerun[:2] == (3, {"marts": "skipped", "models": "skipped"})


def test_refresh_reruns_failed_or_stale_steps(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", **generate_edge_case_tables() | {"fact_sales": []}
    )
    output_dir = str(tmp_path / "out")

    def run(**options):
        return refresh.run_refresh(
            spark, data_dir, output_dir, "2024-12-31", **options
        ).steps

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(abc_analysis, "abc_products", fail)
        with pytest.raises(marts.StageFailed, match="aggregate.*disk full"):
            run()
    assert run() == {"marts": "completed", "models": "failed"}
    assert (
        column(refresh.list_stored_outputs(spark, output_dir), "row_count") == [0] * 4
    )
    assert run() == {"marts": "skipped", "models": "failed"}
    add_parquet_file(data_dir, "fact_sales", make_records("sale_id", (1,)))
    assert run(marts_only=True) == {"marts": "completed"}


def test_dashboard_panels_match_standalone_reports(spark, awkward_dir, tmp_path):
    metrics_df = dashboard.dashboard_refresh(spark, awkward_dir, tmp_path)
    assert set(column(metrics_df, "panel")) == set(dashboard.PANELS)
    standalone_reports = {
        "kpis": reports.kpis(spark, awkward_dir, None, None),
        "trend": anomalies.monthly_trend_with_anomalies(spark, awkward_dir),
        "categories": reports.category_breakdown(spark, awkward_dir),
        "regions": reports.regional_breakdown(spark, awkward_dir),
        "best_sellers": products.top_products(spark, awkward_dir),
        "segments": segments.segment_summary(spark, awkward_dir),
        "forecast": forecasts.revenue_forecast(spark, awkward_dir),
    }
    for name, panel_df in dashboard.read_dashboard(spark, str(tmp_path)).items():
        assert_same_rows(panel_df.collect(), standalone_reports[name].collect())


def test_failed_publish_keeps_serving_previous_release(
    spark, unsold_dir, small_dir, tmp_path, monkeypatch
):
    dashboard.dashboard_refresh(spark, unsold_dir, tmp_path)
    monkeypatch.setattr(dashboard, "mark_complete", fail)
    with pytest.raises(OSError, match="disk full"):
        dashboard.dashboard_refresh(spark, small_dir, tmp_path)
    assert column(
        dashboard.read_dashboard(spark, str(tmp_path))["kpis"], "sale_rows"
    ) == [0]
