"""Checks of the star schema's keys and ranges, and profiles of what was loaded."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.dates import days_between
from tillmark.functions.numbers import total
from tillmark.operators.filters import filter_not_null
from tillmark.operators.joins import fits_broadcast, join_dimensions
from tillmark.sources.schemas import SALES, require_columns
from tillmark.sources.star import STAR_TABLES, StarSchema
from tillmark.sources.tables import create_local_dataframe
from tillmark.workspace import materialize

# Each link of the sales: its column, the dimension that it points to, and that dimension's key.
FOREIGN_KEYS = (
    ("sale_date", "calendar", "cal_date"),
    ("customer_id", "customers", "customer_id"),
    ("product_id", "products", "product_id"),
    ("store_id", "stores", "store_id"),
    ("seller_id", "sellers", "seller_id"),
)
# A sale cannot do without these. Web sales, for one, have no seller.
MANDATORY_KEYS = ("sale_id", "sale_date", "customer_id", "product_id")


def has_null_key() -> Column:
    """Whether a sale line has a null in a mandatory key."""
    return reduce(operator.or_, (F.col(key).isNull() for key in MANDATORY_KEYS))


def out_of_range() -> dict[str, Column]:
    """For each column that has a valid range, whether a value is outside it. Nulls pass."""
    return {
        "quantity": F.col("quantity") <= 0,
        "discount": ~F.col("discount").between(0, 1),
    }


def data_quality_report(star: StarSchema) -> DataFrame:
    """The violations of each null, range, orphan and duplicate rule, also where there are none."""
    rules = [("sale_id", "null_key", F.col("sale_id").isNull())]
    rules += [
        (column, "out_of_range", broken) for column, broken in out_of_range().items()
    ]
    findings = [
        _rule_result_struct(SALES.name, column, rule, F.count_if(broken), F.count("*"))
        for column, rule, broken in rules
    ]
    reports = [
        _aggregate_to_rows(star.sales, findings),
        *(_foreign_key_report(star, *link) for link in FOREIGN_KEYS),
    ]
    return reduce(DataFrame.unionByName, reports)


def with_rejection_reasons(
    sales: DataFrame,
    dimensions: Mapping[str, DataFrame],
    origin: DataFrame | None = None,
) -> DataFrame:
    """Add `reasons`: the rules that a line breaks, joined by commas, and null if it is valid.

    `dimensions` maps each key column to check, such as `store_id`, to its dimension. Each large
    one takes a pass over the sales. If those are costly to compute, give the stored rows that they
    are made from as `origin`, and that is read instead. It must hold every key that the sales have.
    """
    require_columns(
        sales.columns, [*MANDATORY_KEYS, *out_of_range(), *dimensions], SALES.name
    )
    rules = {"null_key": has_null_key()}
    rules |= {f"bad_{column}": broken for column, broken in out_of_range().items()}
    # The whole dimension is judged, as the estimate for its keys alone is far below their size.
    large = [
        key for key, dimension in dimensions.items() if not fits_broadcast(dimension)
    ]
    sold = sales if origin is None else _key_values(origin, large)
    key_lists = []
    for key, dimension in dimensions.items():
        name = key.removesuffix("_id")
        require_columns(dimension.columns, [key], f"dim_{name}")
        listed = dimension.select(key).distinct()
        is_unknown = F.col(key).isNotNull() & F.col(f"_listed_{key}").isNull()
        if key in large:
            # Listing the unknown keys instead shuffles only keys. They are usually few enough to
            # broadcast, and then the wide rows never move.
            listed = materialize(_find_orphan_keys(sold, dimension, key))
            is_unknown = F.col(f"_listed_{key}").isNotNull()
        key_lists.append((listed.withColumn(f"_listed_{key}", F.lit(True)), key))
        rules[f"unknown_{name}"] = is_unknown
    reasons = F.concat_ws(
        ",", *(F.when(broken, name) for name, broken in rules.items())
    )
    return join_dimensions(sales, key_lists, origin=origin).select(
        *sales.columns, F.nullif(reasons, F.lit("")).alias("reasons")
    )


def quality_by_load_day(sales: DataFrame) -> DataFrame:
    """Late, incomplete, out-of-range and repeated rows for each day on which sales were loaded.

    Of rows that agree in everything but `loaded_at`, the earliest is the original. A day's repeats
    are its rows less its originals, so the copies of a row never have to meet in one task.
    """
    loads = sales.withColumn("load_date", F.to_date("loaded_at"))
    delay = days_between("sale_date", "load_date")
    counts = loads.groupBy("load_date").agg(
        F.count("*").alias("row_count"),
        F.count_if(delay > 0).alias("late_rows"),
        F.max(delay).alias("max_delay_days"),
        F.count_if(has_null_key()).alias("null_key_rows"),
        F.count_if(reduce(operator.or_, out_of_range().values())).alias(
            "out_of_range_rows"
        ),
    )
    originals = (
        loads.groupBy(*sales.drop("loaded_at").columns)
        .agg(F.min("load_date").alias("load_date"))
        .groupBy("load_date")
        .agg(F.count("*").alias("_originals"))
    )
    repeats = F.col("row_count") - F.coalesce("_originals", F.lit(0))
    return counts.join(originals, "load_date", "left").select(
        *counts.columns, repeats.alias("repeated_rows")
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, non-null values, distinct ones, and the length of any text.

    The cells of all tables are counted by value in a single shuffle of narrow rows. A distinct
    count per column would instead copy every row, at full width, once for each column.
    """
    columns, cells = [], []
    for table_name, df in tables.items():
        numbers = [str(len(columns) + position) for position in range(len(df.columns))]
        texts = df.toDF(*numbers).select(
            *(F.col(number).cast("string") for number in numbers)
        )
        cells.append(texts.unpivot([], numbers, "_column", "_cell"))
        columns += [
            (number, table_name, *column) for number, column in zip(numbers, df.dtypes)
        ]
    times, cell = F.col("count"), F.col("_cell")
    counts = (
        reduce(DataFrame.union, cells)
        .groupBy("_column", "_cell")
        .count()
        .groupBy("_column")
        .agg(
            F.sum(times).alias("row_count"),
            F.sum(F.when(cell.isNotNull(), times)).alias("filled_count"),
            F.count(cell).alias("distinct_count"),
            F.sum(F.length(cell) * times).alias("text_length"),
        )
    )
    ddl = "_column string, table_name string, column_name string, _type string"
    return (
        create_local_dataframe(counts.sparkSession, columns, ddl)
        .join(counts, "_column", "left")
        .fillna(0)
        .withColumn(
            "text_length", F.when(F.col("_type") == "string", F.col("text_length"))
        )
        .drop("_column", "_type")
    )


def profile_star(star: StarSchema) -> DataFrame:
    """The `profile` of the sales and of each dimension."""
    return profile_tables(
        {STAR_TABLES[key].name: df for key, df in star._asdict().items()}
    )


def _key_values(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The values of the key columns, so that checking them all takes one scan of `rows`."""
    if len(keys) < 2:
        return rows
    return materialize(
        rows.groupingSets([[key] for key in keys], *keys).count().select(*keys)
    )


def _find_orphan_keys(sales: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """The sold keys that the dimension lacks. Unlike a join, grouping broadcasts neither side."""
    sold = filter_not_null(sales, key).select(key, F.lit(False).alias("_listed"))
    listed = dimension.select(key, F.lit(True).alias("_listed"))
    per_key = (
        sold.unionByName(listed).groupBy(key).agg(F.bool_or("_listed").alias("_listed"))
    )
    return per_key.filter(~F.col("_listed")).select(key)


def _foreign_key_report(
    star: StarSchema, column: str, dimension: str, key: str
) -> DataFrame:
    """A link's nulls, orphans and duplicates, from a count of each key on both sides."""
    used = star.sales.select(F.col(column).alias(key), F.lit(True).alias("_sale"))
    listed = getattr(star, dimension).select(key, F.lit(False).alias("_sale"))
    per_key = (
        used.unionByName(listed)
        .groupBy(key)
        .agg(
            F.count_if("_sale").alias("_used"),
            F.count_if(~F.col("_sale")).alias("_listed"),
        )
    )
    times_listed = F.col("_listed")
    nulls = total(F.when(F.col(key).isNull(), F.col("_used")))
    orphans = total(
        F.when(F.col(key).isNotNull() & (times_listed == 0), F.col("_used"))
    )
    duplicates = total(F.greatest(times_listed - 1, F.lit(0)))
    findings = [
        _rule_result_struct(SALES.name, column, "null_key", nulls, total("_used")),
        _rule_result_struct(SALES.name, column, "orphan_key", orphans, total("_used")),
        _rule_result_struct(
            STAR_TABLES[dimension].name,
            key,
            "duplicate_key",
            duplicates,
            total("_listed"),
        ),
    ]
    return _aggregate_to_rows(per_key, findings)


def _rule_result_struct(
    table: str, column: str, rule: str, violations: Column, checked: Column
) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(rule).alias("rule"),
        violations.alias("violations"),
        checked.alias("checked_rows"),
    )


def _aggregate_to_rows(df: DataFrame, aggregates: list[Column]) -> DataFrame:
    """Compute structs of aggregates in one pass, and return each as a row."""
    return df.agg(F.array(*aggregates).alias("_rows")).select(F.inline("_rows"))
