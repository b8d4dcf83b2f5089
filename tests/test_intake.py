from datetime import date
from decimal import Decimal

import pytest

from tests.awkward_data import FEED_HEADER
from tests.builders import column, make_df, make_records, sales, write_tables
from tests.comparison import assert_same_rows, capture_executed_plans
from tillmark.operators import feed, quality
from tillmark.plans import intake
from tillmark.sources.schemas import CUSTOMERS, FEED, SALES, SchemaError
from tillmark.sources.tables import read_table

# Synthetic point-of-sale CSV lines, most deliberately invalid, and their expected parse status.
EXPECTED_STATUS_BY_LINE = {
    "1,2024-10-01,2,3,4,5.5,-1.25,": "ok",
    ",,,,,,,": "ok",
    '"1", 2024-10-01 23:59 ,"",007,-0,5,1,"a, ""b"" \\"': "ok",
    "-9223372036854775808,,,,2147483647,99999999999999.9999,,": "ok",
    '1,,,,,,,"' + '""' * 50_000 + '"': "ok",
    "9223372036854775808,,,,,,,": "bad_value",
    ",,,,2147483648,,,": "bad_value",
    ",,,,,100000000000000,,": "bad_value",
    ",,,,,1.00001,,": "bad_value",
    ",,,,,1.,,": "bad_value",
    ',,,,,"1,5",,': "bad_value",
    "\t1,,,,,,,": "bad_value",
    '"1\n",,,,,,,': "bad_value",
    ",2024-02-30,,,,,,": "bad_value",
    ",2024-10-01T10:00,,,,,,": "bad_value",
    f"{FEED_HEADER},Observacao": "bad_value",
    'x,,,,,,,say "hi"': "malformed",
    ',,,,,,,"closed"early': "malformed",
    ',,,,,,,"' + "never closed " * 5000: "malformed",
    ",,,,,,": "malformed",
    ",,,,,,,,": "malformed",
    "": "malformed",
    None: "malformed",
}


def parse_feed_lines(spark, header, *lines):
    rows = [(line_id, header, line) for line_id, line in enumerate(lines)]
    return feed.parse_feed(make_df(spark, FEED, "line_id header_line csv_line", *rows))


def test_parse_feed_classifies_valid_and_invalid_lines(spark):
    statuses = column(
        parse_feed_lines(spark, f"{FEED_HEADER},Observacao", *EXPECTED_STATUS_BY_LINE),
        "outcome",
        "line_id",
    )
    assert dict(zip(EXPECTED_STATUS_BY_LINE, statuses)) == EXPECTED_STATUS_BY_LINE


def test_missing_column_takes_precedence_over_other_errors(spark):
    header = FEED_HEADER.replace("ID_Venda", " ID_Venda")
    assert set(
        column(parse_feed_lines(spark, header, *EXPECTED_STATUS_BY_LINE), "outcome")
    ) == {"missing_column"}


def test_fields_resolve_to_first_matching_header_column(spark):
    header = ",".join(['"note, free"', *reversed(FEED_HEADER.split(",")), "ID_Venda"])
    parsed_df = parse_feed_lines(
        spark, header, "x,-1.25,5.5,4,3,2,2024-10-01 08:00,1,99"
    )
    expected = (1, date(2024, 10, 1), 2, 3, 4, Decimal("5.5"), Decimal("-1.25"))
    assert parsed_df.select(*feed.FEED_COLUMNS).collect() == [expected]


def test_quarantine_preserves_raw_lines(spark, awkward_dir, tmp_path):
    intake.ingest_sales_feed(spark, awkward_dir, tmp_path)
    accepted_df = spark.read.parquet(f"{tmp_path}/feed_sales.parquet")
    quarantined_df = spark.read.parquet(f"{tmp_path}/feed_quarantine.parquet")
    rejected_df = read_table(spark, awkward_dir, FEED).join(
        accepted_df, "line_id", "left_anti"
    )
    assert accepted_df.count() > 0
    assert_same_rows(quarantined_df.drop("outcome").collect(), rejected_df.collect())


def test_union_of_valid_and_quarantined_sales_equals_input(spark, small_dir, tmp_path):
    intake.validate_sales(spark, small_dir, tmp_path)
    table_path = f"{tmp_path}/checked_sales.parquet"
    valid = spark.read.parquet(f"{table_path}/verdict=valid").drop("reasons").collect()
    quarantined = (
        spark.read.parquet(f"{table_path}/verdict=quarantined")
        .drop("reasons")
        .collect()
    )
    assert valid and quarantined
    assert_same_rows(valid + quarantined, read_table(spark, small_dir, SALES).collect())


def test_validation_splits_sales_in_one_pass_without_sorting(
    spark, small_dir, tmp_path
):
    plans = capture_executed_plans(
        spark, lambda: intake.validate_sales(spark, small_dir, tmp_path)
    )
    (plan,) = [plan for plan in plans if "fact_sales.parquet" in plan]
    assert "WriteFiles" in plan and "Sort" not in plan


def test_large_dimension_keys_are_not_broadcast(spark, tmp_path):
    customers = make_records("customer_id", *zip([*range(2000), 7]))
    dimension_df = read_table(
        spark, write_tables(tmp_path, dim_customer=customers), CUSTOMERS
    )
    size_bytes = sum(path.stat().st_size for path in tmp_path.glob("*/*.parquet"))
    rows = [
        (sale_id, "2024-10-01", key, 1)
        for sale_id, key in enumerate([7, 5000, 5000, None])
    ]
    sales_df = sales(spark, "sale_id sale_date customer_id product_id", *rows)
    results = []
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size_bytes // 2)
    try:
        plans = capture_executed_plans(
            spark,
            lambda: results.append(
                quality.with_rejection_reasons(sales_df, {"customer_id": dimension_df})
            ),
        )
        reasons = column(results[0], "reasons", "sale_id")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert reasons == [None, "unknown_customer", "unknown_customer", "null_key"]
    assert not any("Broadcast" in plan for plan in plans)
    assert not set(results[0].inputFiles()) & set(dimension_df.inputFiles())


def test_validation_error_reports_missing_column(spark):
    with pytest.raises(SchemaError, match="discount"):
        quality.with_rejection_reasons(sales(spark, "").drop("discount"), {})
