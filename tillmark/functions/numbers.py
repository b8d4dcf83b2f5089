"""Sums, ratios and rounding.

Monetary values stay decimal until final output, so totals do not depend on partitioning, and
ties and thresholds are evaluated on exact values.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def mean(value: Column | str, default: float | None = None) -> Column:
    """Average the non-null values, avoiding the fixed scale of a decimal `avg`."""
    return safe_divide(F.sum(value), F.count(value), default)


def safe_divide(
    numerator: Column, denominator: Column, default: float | None = 0.0
) -> Column:
    """Divide as doubles, returning `default` if the denominator is 0 or either operand is null."""
    quotient = _normalize_negative_zero(
        F.try_divide(numerator.cast("double"), denominator.cast("double"))
    )
    return quotient if default is None else F.coalesce(quotient, F.lit(float(default)))


def growth_rate(current: Column, previous: Column) -> Column:
    """Return the relative change from `previous`, or 0 if the baseline is 0 or null."""
    return safe_divide(current - previous, previous)


def round2(value: Column) -> Column:
    """Round a decimal half-even to two places and cast it to double."""
    return F.bround(value, 2).cast("double")


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the exact quotient of decimals or integers, rounded half-even to two places.

    The result is null if the denominator is 0. Dividing before rounding can push a value to the
    wrong side of a rounding midpoint, so near-ties are resolved by cross-multiplication. All other
    quotients use the floating-point fast path.
    """
    scaled_ratio = F.try_divide(
        numerator.cast("double") * 100, denominator.cast("double")
    )
    fast_rounded = F.rint(scaled_ratio)
    lower_bound = F.floor(scaled_ratio)
    midpoint_diff = numerator * 200 - denominator * (lower_bound * 2 + 1).cast(
        "decimal(20,0)"
    )
    exact_rounded = F.rint(
        lower_bound + 0.5 + F.signum(midpoint_diff) * F.signum(denominator) / 4
    )
    return _normalize_negative_zero(
        F.when(F.abs(scaled_ratio - fast_rounded) < 0.49, fast_rounded).otherwise(
            exact_rounded
        )
        / 100
    )


def compare_ratio(numerator: Column, denominator: Column, threshold: Decimal) -> Column:
    """Return -1, 0 or 1 if the exact quotient is below, equal to or above `threshold`.

    As in `safe_divide`, an undefined quotient is treated as 0.
    """
    comparison = F.signum(numerator - denominator * F.lit(threshold)) * F.signum(
        denominator
    )
    return F.coalesce(F.when(denominator != 0, comparison), F.signum(F.lit(-threshold)))


def _normalize_negative_zero(value: Column) -> Column:
    return value + 0.0
