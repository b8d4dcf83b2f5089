import random
from decimal import Decimal

import numpy as np
import pytest

from tests.builders import column, make_df, sales
from tests.comparison import assert_same_rows
from tillmark.operators import abc_analysis, inventory, products
from tillmark.sources.schemas import INVENTORY, PRODUCTS


def make_product_sales(spark, revenues):
    rows = [
        (product_id, 1, revenue, revenue) for product_id, revenue in enumerate(revenues)
    ]
    return sales(spark, "product_id quantity unit_price net_revenue", *rows)


@pytest.mark.parametrize(
    "revenues, in_mart, on_curve",
    [
        ([80, 15, 5], "ABC", "ABC"),
        ([60, 20, 20], "AAC", "ACC"),
        ([80_004, 19_996], "AC", "BC"),
        ([10, -10], "CC", "AA"),
    ],
)
def test_abc_mart_and_curve_differ_on_ties_and_rounding(
    spark, revenues, in_mart, on_curve
):
    def get_class_letters(classified_df):
        return "".join(
            label[0] for label in column(classified_df, "abc_class", "product_id")
        )

    assert (
        get_class_letters(
            abc_analysis.abc_products(make_product_sales(spark, revenues))
        )
        == in_mart
    )
    assert (
        get_class_letters(abc_analysis.abc_curve(make_product_sales(spark, revenues)))
        == on_curve
    )


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: round(rng.lognormvariate(5, 2) - 20, 2),
        lambda rng: 10**9 + Decimal(rng.randrange(5000)) / 10_000,
        lambda rng: rng.choice([50, 50, 50, 100, 0]),
        lambda rng: -1,
    ],
    ids=["long tail", "nearly equal", "heavy ties", "only losses"],
)
def test_approx_abc_misclassifies_only_near_thresholds(spark, draw):
    rng = random.Random(3)
    sales_df = sales(
        spark, "product_id net_revenue", *((key, draw(rng)) for key in range(3000))
    )
    rows = abc_analysis.approx_abc_classes(sales_df).orderBy("net_revenue").collect()
    revenues = np.array([float(row.net_revenue) for row in rows])
    assert len(rows) == 3000
    assert [row.abc_class for row in rows] == sorted(
        (row.abc_class for row in rows), reverse=True
    )
    assert len({row[1:] for row in rows}) == len(set(revenues))
    for revenue, row in zip(revenues, rows):
        share = (
            revenues[revenues >= revenue].sum() / revenues.clip(0).sum()
            if revenue > 0
            else 2
        )
        allowed = {
            "ABC"[np.searchsorted([0.8, 0.95], share + tolerance)]
            for tolerance in (-0.005, 0.005)
        }
        assert row.abc_class in allowed


def test_unknown_products_count_in_totals_but_not_in_top_products(spark):
    products_df = make_df(
        spark, PRODUCTS, "product_id category", (1, "a"), (2, "A"), (3, "a")
    )
    sales_df = make_product_sales(spark, [99, 10, 20, 10])
    assert products.product_totals(sales_df).count() == 4
    for category, expected in [
        (None, [2, 1, 3]),
        ("", [2, 1, 3]),
        ("a", [1, 3]),
        ("b", []),
    ]:
        top_df = products.top_products(sales_df, products_df, category=category)
        assert column(top_df, "product_id", "place") == expected
    with pytest.raises(ValueError, match="limit"):
        products.top_products(sales_df, products_df, 101)


def test_top_n_includes_ties_and_keeps_product_named_outros_separate(spark):
    products_df = make_df(
        spark, PRODUCTS, "product_id product_name", *enumerate(["Outros", *"abcd"])
    )
    result_df = products.top_n_or_other(
        make_product_sales(spark, [9, 5, 5, 2, 1]), products_df, n=2
    )
    expected = [
        ("Outros", 1, 9, 1),
        ("a", 2, 5, 1),
        ("b", 2, 5, 1),
        ("Outros", None, 3, 2),
    ]
    assert set(result_df.collect()) == set(expected)


def test_product_rank_aggregates_by_name_within_each_group(spark):
    products_df = make_df(
        spark, PRODUCTS, "product_id product_name", (1, "a"), (2, "a"), (3, "b")
    )
    rows = [(1, 1, 1, 3), (1, 2, 1, 3), (1, 3, 1, 5), (2, 3, 1, 1)]
    sales_df = sales(spark, "store_id product_id quantity unit_price", *rows)
    ranked_df = products.product_rank(sales_df, products_df, ["store_id"]).drop(
        "gross_revenue"
    )
    assert_same_rows(ranked_df.collect(), [(1, "a", 1), (1, "b", 2), (2, "b", 1)])


@pytest.mark.parametrize("by", [[], ["product_id"], ["seller_id"]])
def test_inventory_turnover_uses_average_stock_value(spark, by):
    inventory_df = make_df(
        spark, INVENTORY, "product_id stock_value", (1, 100), (1, 200), (1, None)
    )
    sales_df = sales(spark, "product_id quantity unit_cost", (1, 1, 100), (1, 2, 100))
    result_df = inventory.inventory_days(sales_df, inventory_df, by)
    assert result_df.select("turnover", "inventory_days").collect() == [(2, 182.5)]
