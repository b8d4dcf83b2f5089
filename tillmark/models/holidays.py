"""National holiday calendar used to fit holiday effects in the forecast models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.operators.joins import join_dimension
from tillmark.sources.schemas import HOLIDAYS
from tillmark.sources.tables import read_table

# Brazil's fixed-date national holidays, as (month, day, first year observed).
FIXED_HOLIDAYS = {
    "Confraternização Universal": (1, 1, 1949),
    "Tiradentes": (4, 21, 1949),
    "Dia do Trabalhador": (5, 1, 1949),
    "Independência do Brasil": (9, 7, 1949),
    "Nossa Senhora Aparecida": (10, 12, 1980),
    "Finados": (11, 2, 1949),
    "Proclamação da República": (11, 15, 1949),
    "Consciência Negra": (11, 20, 2024),
    "Natal": (12, 25, 1949),
}
GOOD_FRIDAY = "Sexta-feira Santa"


def read_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """Read the holiday table in `folder`, falling back to Brazil's national holidays if missing."""
    try:
        return read_table(spark, folder, HOLIDAYS)
    except FileNotFoundError:
        return brazilian_holidays(spark)


def brazilian_holidays(
    spark: SparkSession, first_year: int = 1990, last_year: int = 2100
) -> DataFrame:
    """Return `holiday_date` and `holiday_name` for each national holiday in the year range."""
    year = F.col("id").cast("int")
    dates = {
        name: F.when(
            year >= effective_year, F.make_date(year, F.lit(month), F.lit(day))
        )
        for name, (month, day, effective_year) in FIXED_HOLIDAYS.items()
    }
    dates[GOOD_FRIDAY] = F.date_sub(_easter_sunday(year), 2)
    return (
        spark.range(first_year, last_year + 1)
        .withColumns(dates)
        .unpivot([], list(dates), "holiday_name", "holiday_date")
        .filter(F.col("holiday_date").isNotNull())
        .select("holiday_date", "holiday_name")
    )


def with_holidays(series: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add `is_holiday` and a sorted `holiday_names` array (null on non-holidays) for each `ds`."""
    lookup = holidays.groupBy(F.col("holiday_date").alias("ds")).agg(
        F.sort_array(F.collect_set("holiday_name")).alias("holiday_names")
    )
    is_holiday = F.col("holiday_names").isNotNull().alias("is_holiday")
    return join_dimension(series, lookup, "ds").select(
        *series.columns, is_holiday, "holiday_names"
    )


def _easter_sunday(year: Column) -> Column:
    """Compute Easter as the Sunday after the paschal full moon. Valid for 1900 to 2199."""
    metonic_year = year % 19
    moon_offset = (metonic_year * 19 + 24) % 30
    moon_offset -= (
        (moon_offset == 29) | ((moon_offset == 28) & (metonic_year > 10))
    ).cast("int")
    return F.next_day(
        F.date_add(F.make_date(year, F.lit(3), F.lit(21)), moon_offset), "Sunday"
    )
