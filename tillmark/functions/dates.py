"""Date arithmetic and strict parsing of date strings."""

import datetime
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = datetime.date | str

_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def as_date(value: DateLike) -> datetime.date:
    """Convert a date or valid YYYY-MM-DD string to a date. Raise ValueError for anything else."""
    if isinstance(value, datetime.date):
        return datetime.date(value.year, value.month, value.day)
    if isinstance(value, str) and re.fullmatch(_ISO_DATE, value):
        try:
            return datetime.date.fromisoformat(value)
        except ValueError:
            pass
    raise ValueError(f"expected a date as YYYY-MM-DD, got {value!r}")


def resolve_as_of_date(as_of: DateLike | None) -> datetime.date:
    """Return the validated as-of date, defaulting to today."""
    return as_date(as_of) if as_of else datetime.date.today()


def resolve_report_year(year: int | None) -> int:
    """Return the report year, defaulting to the current year."""
    return year or datetime.date.today().year


def resolve_report_period(
    start: DateLike | None, end: DateLike | None
) -> tuple[datetime.date, ...]:
    """Return the validated start and end dates of a report, defaulting to year to date."""
    end_date = resolve_as_of_date(end)
    return as_date(start) if start else end_date.replace(month=1, day=1), end_date


def resolve_training_cutoff(
    cutoff: DateLike | None, as_of: DateLike | None = None
) -> datetime.date:
    """Return a persisted model's last training date, defaulting to the previous quarter end."""
    as_of_date = resolve_as_of_date(as_of)
    quarter_start = datetime.date(
        as_of_date.year, as_of_date.month - (as_of_date.month - 1) % 3, 1
    )
    return as_date(cutoff) if cutoff else quarter_start - datetime.timedelta(days=1)


def parse_iso_date(text: Column) -> Column:
    """Parse `text` strictly as YYYY-MM-DD, returning null for any other input."""
    return F.when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def iso_date(date_col: Column | str) -> Column:
    """Format the date as a YYYY-MM-DD string."""
    return F.date_format(date_col, "yyyy-MM-dd")


def date_parts(date_col: Column | str) -> dict[str, Column]:
    """Return the year, month, day of month and weekday (Monday is 0), keyed by column name."""
    return {
        "sale_year": F.year(date_col),
        "sale_month": F.month(date_col),
        "day_of_month": F.dayofmonth(date_col),
        "weekday": F.weekday(date_col),
    }


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from `start` to `end`, negative if `end` is earlier."""
    return F.datediff(end, start)


def shift_date(date_col: Column | str, days: int = 0, months: int = 0) -> Column:
    """Shift a date by months, clamping to the end of a shorter month, and then by days."""
    return F.date_add(F.add_months(date_col, months), days)


def month_start(date_col: Column | str) -> Column:
    """Truncate the date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_bounds(date_col: Column | str, offset: int = 0) -> tuple[Column, Column]:
    """Return the first and last day of the month `offset` months from the date."""
    shifted_date = F.add_months(date_col, offset)
    return month_start(shifted_date), F.last_day(shifted_date)


def absolute_month_index(date_col: Column | str) -> Column:
    """Return a month index that is consecutive across year boundaries."""
    return F.year(date_col) * 12 + F.month(date_col)


def count_month_boundaries(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries from `start` to `end`, e.g. 1 from 31 January to 1 February."""
    return absolute_month_index(end) - absolute_month_index(start)
