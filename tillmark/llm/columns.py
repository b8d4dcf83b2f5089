"""Column expressions shared by the text operators. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.sources.schemas import quoted_col

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def words_of(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Return the integer quotient, exact over the full bigint range."""
    return F.call_function("div", dividend, F.lit(divisor))


def row_hash(df: DataFrame) -> Column:
    """Hash all columns, regardless of type, for use as a deterministic tie-breaker."""
    values = [quoted_col(name).cast("string") for name in df.columns]
    return F.xxhash64(*values, *(value.isNull() for value in values))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any columns with the same names.

    The struct is passed through a generator (`explode`) to stop the optimiser from inlining its
    expression into every field and every downstream filter.
    """
    temp_col = unique_column_name(df, "record")
    return _flatten_struct(
        df.withColumn(temp_col, F.explode(F.array(struct_col))), temp_col
    )


def join_lookup(df: DataFrame, lookup_df: DataFrame, **join_keys: Column) -> DataFrame:
    """Left join `lookup_df`, matching its key columns to the `join_keys` expressions.

    Adds its non-key columns, which are null for unmatched rows and replace any columns with the
    same names. The keys are computed before the join, so text used only in a key is not shuffled.
    """
    key_col = unique_column_name(df, "key")
    value_col = unique_column_name(df, "fact")
    non_key_cols = [name for name in lookup_df.columns if name not in join_keys]
    keyed_df = df.withColumn(
        key_col, F.struct(*(expr.alias(name) for name, expr in join_keys.items()))
    )
    packed_df = lookup_df.select(
        F.struct(*join_keys).alias(key_col), F.struct(*non_key_cols).alias(value_col)
    )
    return _flatten_struct(
        keyed_df.join(packed_df, key_col, "left").drop(key_col), value_col
    )


def _flatten_struct(df: DataFrame, col_name: str) -> DataFrame:
    fields = df.schema[col_name].dataType.names
    return df.withColumns({field: F.col(col_name)[field] for field in fields}).drop(
        col_name
    )
