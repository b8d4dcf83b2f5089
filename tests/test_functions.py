from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import sales
from tillmark.functions import dates, labels, measures, numbers
from tillmark.sources.tables import create_local_dataframe

AMOUNTS = st.decimals(min_value=-(10**13), max_value=10**13, places=4)
DIVISORS = st.decimals(1000, 10**13, places=4) | st.decimals(-(10**13), -1000, places=4)


def evaluate(spark, ddl, rows, expression):
    return [
        row[0]
        for row in create_local_dataframe(spark, rows, ddl).select(expression).collect()
    ]


def evaluate_ratios(spark, pairs, function):
    rows = [
        tuple(None if value is None else Decimal(value) for value in pair)
        for pair in pairs
    ]
    expression = function(F.col("n"), F.col("d"))
    return evaluate(spark, "n decimal(28,4), d decimal(28,4)", rows, expression)


@given(st.lists(st.tuples(AMOUNTS, DIVISORS), max_size=100))
@example(
    [(Decimal(n) / 1000, Decimal(d)) for n in range(-3000, 3000, 5) for d in (1, -1, 3)]
)
def test_rounded_ratio_matches_exact_arithmetic(spark, pairs):
    expected = [float(round(Fraction(n) / Fraction(d), 2)) for n, d in pairs]
    assert evaluate_ratios(spark, pairs, numbers.rounded_ratio) == expected


def test_rounded_ratio_is_exact_beyond_double_precision(spark):
    divisor = 10**21
    midpoint = Decimal(125 * 10**18)
    pairs = [
        (midpoint + offset, divisor)
        for offset in (Decimal("-0.0001"), 0, Decimal("0.0001"))
    ]
    assert evaluate_ratios(spark, pairs, numbers.rounded_ratio) == [0.12, 0.12, 0.13]


def test_division_with_zero_divisor_or_null_operand(spark):
    pairs = [(1, 0), (1, None), (None, 1)]
    assert evaluate_ratios(spark, pairs, numbers.rounded_ratio) == [None] * 3
    assert evaluate_ratios(spark, pairs, numbers.safe_divide) == [0.0] * 3


def test_division_never_returns_negative_zero(spark):
    assert str(evaluate_ratios(spark, [(0, -5)], numbers.safe_divide)) == "[0.0]"
    assert (
        str(evaluate_ratios(spark, [("0.001", -5)], numbers.rounded_ratio)) == "[0.0]"
    )


def test_round2_rounds_half_to_even(spark):
    pairs = [("0.125", 1), ("2.675", 1), ("-1.015", 1)]
    assert evaluate_ratios(spark, pairs, lambda n, _: numbers.round2(n)) == [
        0.12,
        2.68,
        -1.02,
    ]


def test_rfm_segment_maps_every_score_pair(spark):
    segments_by_recency = {
        5: "Potencial Potencial Leais Champions Champions",
        4: "Potencial Potencial Leais Champions Champions",
        3: "Perdidos Em_Risco Leais Leais Perdidos",
        2: "Perdidos Em_Risco Em_Risco Em_Risco Perdidos",
        1: "Perdidos Perdidos Perdidos Perdidos Perdidos",
        None: "Perdidos Perdidos Perdidos Perdidos Perdidos",
    }
    scores = list(product(segments_by_recency, range(1, 6)))
    actual = evaluate(
        spark, "r int, f int", scores, labels.rfm_segment(F.col("r"), F.col("f"))
    )
    assert actual == [
        segments_by_recency[r].split()[f - 1].replace("_", " ") for r, f in scores
    ]


def test_rfm_code_requires_all_three_scores(spark):
    code = labels.rfm_code(F.col("r"), F.lit(4), F.lit(5))
    assert evaluate(spark, "r int", [(5,), (None,)], code) == ["545", None]


def test_abc_thresholds_are_inclusive(spark):
    shares = [(80.0,), (80.01,), (95.0,), (95.01,), (None,)]
    assert evaluate(spark, "p double", shares, labels.abc_class(F.col("p"))) == list(
        "ABBCC"
    )


def test_target_status_boundary_values(spark):
    met = "Meta Atingida"
    near = "Próximo da Meta"
    below = "Abaixo da Meta"
    pairs = [
        (100, 100),
        (90, 100),
        (89, 100),
        ("0.63", "0.7"),
        (5, 0),
        (5, None),
        (-95, -100),
    ]
    expected = [met, near, below, near, below, below, near]
    assert evaluate_ratios(spark, pairs, labels.target_status) == expected


def test_trend_icon_is_flat_at_exactly_five_percent_change(spark):
    pairs = [("1.05", 1), ("1.0501", 1), ("0.95", 1), ("0.9499", 1), (7, 0), (-2, -1)]
    assert "".join(evaluate_ratios(spark, pairs, labels.trend_icon)) == "►▲►▼►▲"


def test_growth_color_depends_on_sign(spark):
    rates = [(0.01,), (-0.01,), (0.0,)]
    colors = evaluate(spark, "g double", rates, labels.growth_color(F.col("g")))
    assert colors == ["Verde", "Vermelho", "Cinza"]


@pytest.mark.parametrize(
    "text",
    [
        "2023-02-29",
        "2024-1-5",
        "20240105",
        " 2024-01-05",
        "2024-01-05\n",
        "0000-01-01",
        "",
    ],
)
def test_rejects_invalid_iso_dates(spark, text):
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        dates.as_date(text)
    assert evaluate(spark, "t string", [(text,)], dates.parse_iso_date(F.col("t"))) == [
        None
    ]


def test_date_parameters():
    assert dates.as_date("2024-02-29") == date(2024, 2, 29)
    assert dates.as_date(datetime(2024, 2, 29, 9)) == date(2024, 2, 29)
    assert date.today() <= dates.resolve_as_of_date(None) <= date.today()


def test_calendar_arithmetic(spark):
    day = F.lit(date(2024, 1, 31))
    month_start, month_end = dates.month_bounds(day, -1)
    cases = [
        (F.array(*dates.date_parts(day).values()), [2024, 1, 31, 2]),
        (dates.shift_date(day, months=1), date(2024, 2, 29)),
        (dates.shift_date(day, days=-31), date(2023, 12, 31)),
        (dates.count_month_boundaries(day, dates.shift_date(day, days=1)), 1),
        (dates.count_month_boundaries(month_start, day), 1),
        (dates.days_between(day, month_end), -31),
        (dates.iso_date(month_start), "2023-12-01"),
    ]
    actual = spark.range(1).select(*(expression for expression, _ in cases)).first()
    assert list(actual) == [expected for _, expected in cases]


def test_measures_support_rollup(spark):
    sales_df = sales(
        spark,
        "store_id sale_id quantity unit_price unit_cost discount",
        (1, 7, 2, 50, 30, "0.1"),
        (2, 7, 1, 100, 50, None),
    )
    totals_df = sales_df.rollup("store_id").agg(
        measures.gross_revenue(),
        measures.discount_loss(),
        measures.net_revenue(),
        measures.total_cost(),
        measures.gross_profit(),
        measures.gross_margin(),
        measures.average_order_value(),
        measures.average_discount(),
        measures.sales_count(),
    )
    grand_total = totals_df.filter("store_id IS NULL").first()
    assert grand_total[1:] == (200, 10, 190, 110, 80, 80 / 190, 200, 0.1, 2)
