"""Business rules that map scores and ratios to report labels.

Ratio rules take both operands, so that rounding errors cannot move a value across a threshold.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmark.functions.numbers import compare_ratio

# Customer segments with their inclusive recency and frequency score ranges; the first match wins.
SEGMENT_RULES = {
    "Champions": ((4, 5), (4, 5)),
    "Leais": ((3, 5), (3, 4)),
    "Potencial": ((4, 5), (1, 2)),
    "Em Risco": ((2, 3), (2, 4)),
}
LOST_SEGMENT = "Perdidos"
SEGMENTS = (*SEGMENT_RULES, LOST_SEGMENT)

# ABC classes, their curve report labels, and the cumulative revenue share cutoffs for A and B.
ABC_CLASSES = ("A", "B", "C")
ABC_CURVE_LABELS = ("A - 80%", "B - 15%", "C - 5%")
ABC_LIMITS = (Decimal("0.80"), Decimal("0.95"))

# Sales target statuses (met, near, below), and the minimum attainment for the first two.
TARGET_STATUSES = ("Meta Atingida", "Próximo da Meta", "Abaixo da Meta")
TARGET_LIMITS = (Decimal("1"), Decimal("0.90"))

# Colors and icons for rising, falling and flat revenue, and the growth threshold for the icons.
GROWTH_COLORS = ("Verde", "Vermelho", "Cinza")
TREND_ICONS = ("▲", "▼", "►")
TREND_THRESHOLD = Decimal("0.05")

# Label for the row that aggregates everything outside the top N.
OTHERS_LABEL = "Outros"


def rfm_code(r_score: Column, f_score: Column, m_score: Column) -> Column:
    """Concatenate the RFM scores into a string such as "545"; null if any score is null."""
    return F.concat(*(score.cast("string") for score in (r_score, f_score, m_score)))


def rfm_segment(r_score: Column, f_score: Column) -> Column:
    """Return the customer segment for the recency and frequency scores."""
    matches = [
        F.when(
            r_score.between(*recency_range) & f_score.between(*frequency_range), segment
        )
        for segment, (recency_range, frequency_range) in SEGMENT_RULES.items()
    ]
    return F.coalesce(*matches, F.lit(LOST_SEGMENT))


def abc_class(cumulative_pct: Column) -> Column:
    """Classify a cumulative revenue percentage as A, B or C. Null maps to C."""
    return _first_matching_label(
        [cumulative_pct <= int(limit * 100) for limit in ABC_LIMITS], ABC_CLASSES
    )


def abc_curve_label(cumulative_revenue: Column, total_revenue: Column) -> Column:
    """Return the ABC curve label for the unrounded cumulative revenue share."""
    conditions = [
        compare_ratio(cumulative_revenue, total_revenue, limit) <= 0
        for limit in ABC_LIMITS
    ]
    return _first_matching_label(conditions, ABC_CURVE_LABELS)


def target_status(revenue: Column, target: Column) -> Column:
    """Classify target attainment as met, near or below. A missing target maps to below."""
    conditions = [compare_ratio(revenue, target, limit) >= 0 for limit in TARGET_LIMITS]
    return _first_matching_label(conditions, TARGET_STATUSES)


def growth_color(growth: Column) -> Column:
    """Return the report color for the sign of a growth rate."""
    return _first_matching_label([growth > 0, growth < 0], GROWTH_COLORS)


def trend_icon(current: Column, previous: Column) -> Column:
    """Return an up or down arrow for a change of more than 5%, and a sideways arrow otherwise."""
    change = current - previous
    is_rising = compare_ratio(change, previous, TREND_THRESHOLD) > 0
    is_falling = compare_ratio(change, previous, -TREND_THRESHOLD) < 0
    return _first_matching_label([is_rising, is_falling], TREND_ICONS)


def _first_matching_label(conditions: list[Column], labels: tuple[str, ...]) -> Column:
    """Return the label of the first true condition, falling back to the last label."""
    return F.coalesce(*map(F.when, conditions, labels), F.lit(labels[-1]))
