import pytest

from tillmark import cli
from tillmark.sources.csv_files import read_csv


def run(spark, *args):
    return cli.run(spark, cli.build_parser().parse_args(map(str, args)))


def test_options_are_parsed_to_parameter_types():
    parse = cli.build_parser().parse_args
    assert parse(["top_anomalies", "d", "--limit", "3"]).limit == 3
    assert (
        parse(["daily_anomalies", "d", "--contamination", "0.1"]).contamination == 0.1
    )
    assert parse(["full_refresh", "d", "--marts-only"]).marts_only is True
    assert parse(["rfm_metrics_incremental", "d", "--cutoffs", "a", "b"]).cutoffs == [
        "a",
        "b",
    ]


def test_prints_report_to_stdout(spark, small_dir, capsys):
    assert run(spark, "kpis", small_dir, "--start", "", "--end", "2023-06-30") == 0
    assert "margin_pct" in capsys.readouterr().out


def test_saves_report_to_csv(spark, small_dir, tmp_path):
    assert (
        run(
            spark, "top_n_or_other", small_dir, "--n", 3, "--save", tmp_path / "top.csv"
        )
        == 0
    )
    assert read_csv(spark, f"{tmp_path}/top.csv").count() == 4
    assert run(spark, "categories", small_dir, "--save", tmp_path / "top.csv") == 1


def test_invalid_input_logs_error_and_exits_nonzero(spark, small_dir, tmp_path, caplog):
    assert run(spark, "kpis", small_dir, "--start", "yesterday") == 1
    assert run(spark, "build_marts", tmp_path) == 1
    assert "YYYY-MM-DD" in caplog.text and "fact_sales is missing" in caplog.text
