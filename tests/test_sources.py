import gzip
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import column, make_df, make_records, sales, write_tables
from tests.comparison import assert_same_rows, capture_executed_plans
from tillmark.sources import files
from tillmark.sources.csv_files import read_csv, read_csv_dates
from tillmark.sources.schemas import CALENDAR, PRODUCTS, SALES, SELLERS, SchemaError
from tillmark.sources.star import load_star, register_views, write_star
from tillmark.sources.tables import read_table, write_csv, write_parquet, write_table

TEXTS = st.text(
    st.sampled_from("ab ,\"\\\n\r\t#'é") | st.characters(codec="utf-8"), min_size=1
)


@given(st.lists(TEXTS, max_size=60))
@example(
    [
        " padded ",
        '"',
        '""',
        "\\",
        '\\"',
        "\r",
        "\r\n",
        "\n\n",
        "null",
        '"\0',
        "x" * 20_000,
    ]
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, texts):
    rows = [(product_id, text, text[::-1]) for product_id, text in enumerate(texts)]
    products_df = make_df(spark, PRODUCTS, "product_id product_name category", *rows)
    written_df = write_table(
        products_df, tmp_path_factory.mktemp("csv"), PRODUCTS, "csv"
    )
    assert_same_rows(written_df.collect(), rows)


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_star_schema_round_trip(spark, small_dir, tmp_path, fmt):
    star = load_star(spark, small_dir)
    write_star(star, tmp_path, fmt)
    for original_df, loaded_df in zip(star, load_star(spark, tmp_path, fmt)):
        expected_df = original_df.replace("", None) if fmt == "csv" else original_df
        assert loaded_df.dtypes == original_df.dtypes
        assert_same_rows(loaded_df.collect(), expected_df.collect())


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path):
    table_dir = tmp_path / "my data" / "dim_product.csv"
    table_dir.mkdir(parents=True)
    (table_dir / "a.csv").write_text("product_id,product_name,category\n1,pen,office\n")
    (table_dir / "b.csv").write_bytes(
        b"category,size,product_id,product_name\r\nfood,L,2,rice\r\n"
    )
    (table_dir / "c.csv.gz").write_bytes(
        gzip.compress(b"product_name,category,product_id\ntea,,3\n")
    )
    (table_dir / "empty.csv").write_text("")
    products_df = read_table(spark, table_dir.parent, PRODUCTS)
    assert products_df.columns == ["product_id", "product_name", "category", "size"]
    expected = [
        (1, "pen", "office", None),
        (2, "rice", "food", "L"),
        (3, "tea", None, None),
    ]
    assert_same_rows(products_df.collect(), expected)


def test_portuguese_columns_are_renamed_and_cast(spark, tmp_path):
    csv_text = "ID_Vendedor,Meta_Mensal,Data_Admissao,Nome\n17.0,1500.5,2020-03-01 00:00:00,x\n"
    (tmp_path / "dim_vendedor.csv").write_text(csv_text, encoding="utf-8-sig")
    (tmp_path / "dim_tempo.csv").write_text("Data,Mes\n2024-02-29,2\n")
    assert read_table(spark, tmp_path, SELLERS).first().asDict() == {
        "seller_id": 17,
        "hire_date": date(2020, 3, 1),
        "monthly_target": Decimal("1500.5"),
        "Nome": "x",
    }
    assert read_table(spark, tmp_path, CALENDAR).columns == ["cal_date", "cal_month"]


def test_types_are_inferred_without_schema(spark, tmp_path):
    path = tmp_path / "any.csv"
    path.write_text("n,day\n1,2024-01-05 10:30:00\n")
    assert read_csv(spark, str(path)).dtypes[0] == ("n", "int")
    assert read_csv_dates(spark, str(path), ["day"]).first() == (1, date(2024, 1, 5))


def test_type_mismatch_raises(spark, tmp_path):
    (tmp_path / "dim_calendar.csv").write_text("cal_date\nyesterday\n")
    with pytest.raises(PySparkException, match="yesterday"):
        read_table(spark, tmp_path, CALENDAR).collect()


# Deliberately malformed records: one has an unquoted decimal comma, the other is truncated.
@pytest.mark.parametrize("record", ["2,2020-01-01,10,50", "2"])
def test_field_count_mismatch_fails_any_query(spark, tmp_path, record):
    header = "seller_id,hire_date,monthly_target"
    (tmp_path / "dim_seller.csv").write_text(f"{header}\n1,2020-01-01,\n{record}\n")
    sellers_df = read_table(spark, tmp_path, SELLERS)
    for df in (
        sellers_df,
        sellers_df.select("seller_id"),
        sellers_df.filter("monthly_target > 99"),
    ):
        with pytest.raises(PySparkException, match=f"without 3 fields: {record}"):
            df.collect()


def test_sales_csv_with_extra_column_is_read_in_multiple_partitions(spark, tmp_path):
    record = "1,2024-01-01" + ",1" * 11 + "," + "x" * 500
    lines = [",".join([*SALES.required, "note"]), *[record] * 20_000]
    (tmp_path / "fact_sales.csv").write_text("\n".join(lines))
    totals_df = (
        read_table(spark, tmp_path, SALES)
        .groupBy(F.spark_partition_id())
        .sum("quantity")
    )
    assert (
        len(quantities := column(totals_df, "sum(quantity)")) > 1
        and sum(quantities) == 20_000
    )


def test_header_is_read_once_for_files_from_same_write(spark, tmp_path, monkeypatch):
    calls, original_read = [], files.read_first_line
    monkeypatch.setattr(
        files,
        "read_first_line",
        lambda *args: calls.append(args) or original_read(*args),
    )
    sellers_df = make_df(spark, SELLERS, "seller_id", *zip(range(40))).repartition(4)
    written_df = write_table(sellers_df, tmp_path, SELLERS, "csv")
    assert (len(written_df.inputFiles()), len(calls), written_df.count()) == (4, 1, 40)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="dim_calendar"):
        load_star(spark, write_tables(tmp_path, fact_sales=[]))


@pytest.mark.parametrize("write, fmt", [(write_csv, "csv"), (write_parquet, "parquet")])
def test_missing_column_error_includes_column_name(spark, tmp_path, write, fmt):
    write(
        sales(spark, "sale_id", (1,)).drop("quantity"), f"{tmp_path}/fact_sales.{fmt}"
    )
    with pytest.raises(SchemaError, match="fact_sales.*quantity"):
        read_table(spark, tmp_path, SALES)


@pytest.mark.parametrize("target", ["in/fact_sales.parquet", "in", "in/../in/", "link"])
def test_write_rejects_overwriting_its_input(spark, tmp_path, target):
    data_dir = write_tables(tmp_path / "in", fact_sales=make_records("sale_id", (1,)))
    (tmp_path / "link").symlink_to(data_dir)
    with pytest.raises(ValueError, match="over the input"):
        write_parquet(read_table(spark, data_dir, SALES), f"{tmp_path}/{target}")
    assert column(read_table(spark, data_dir, SALES), "sale_id") == [1]


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_write_rejects_overwriting_non_table_path(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="not a table"):
        write_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_overwrite_removes_stale_partitions(spark, tmp_path):
    path = str(tmp_path / "table")
    write_parquet(
        sales(spark, "sale_id store_id", (1, 1), (2, None)), path, ["store_id"]
    )
    written_df = write_parquet(
        sales(spark, "sale_id store_id", (3, 2)), path, ["store_id"]
    )
    assert written_df.columns == list(SALES.columns)
    assert column(written_df, "sale_id") == [3]


@pytest.mark.parametrize("parts", [3, 40])
def test_task_writes_one_file_per_partition_without_sorting(spark, tmp_path, parts):
    df = spark.range(0, 400, numPartitions=1).withColumn("part", F.col("id") % parts)
    path = tmp_path / "table"
    original_conf = spark.conf.getAll
    (plan,) = capture_executed_plans(
        spark, lambda: write_parquet(df, str(path), ["part"])
    )
    assert "WriteFiles" in plan and "Sort" not in plan
    assert len(list(path.glob("part=*/*.parquet"))) == parts
    assert_same_rows(spark.read.parquet(str(path)).collect(), df.collect())
    assert spark.conf.getAll == original_conf


def test_registered_views_are_queryable_with_sql(spark, small_dir):
    star = load_star(spark, small_dir)
    register_views(star)
    assert spark.sql("SELECT count(*) FROM dim_store").first()[0] == star.stores.count()
