"""A small synthetic test warehouse covering the edge cases that the schemas allow.

Values come from short lists, so that ties, zero totals and boundary amounts are common.
A third of the sales are duplicates of one row, the calendar has gaps, and join keys can be null
or unmatched.
"""

import random
from datetime import date, datetime, timedelta

from tests.builders import consecutive_dates, make_records

FEED_HEADER = (
    "ID_Venda,Data_Venda,ID_Cliente,ID_Produto,Quantidade,Receita_Liquida,Lucro_Bruto"
)

# These two characters sort in opposite orders by code point and by UTF-16 code unit.
_CART = "\N{SHOPPING TROLLEY}"
_CIRCLE = "\N{HALFWIDTH WHITE CIRCLE}"
_TEXT_VALUES = [
    None,
    "",
    " ",
    "Bebidas",
    "bebidas",
    "Bebidas ",
    "Café",
    "Cafe\N{COMBINING ACUTE ACCENT}",
]
_TEXT_VALUES += [
    "Outros",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    _CART,
    _CIRCLE,
    "#1",
]
_DATES = [
    None,
    date(2021, 12, 31),
    date(2025, 1, 15),
    date(2023, 2, 28),
    date(2023, 12, 31),
]
_DATES += [date(2024, 1, 29), date(2024, 1, 31), date(2024, 2, 29), date(2024, 3, 31)]
_DATES += [date(2024, 11, 30), date(2024, 12, 1), date(2024, 12, 31)]
_AMOUNTS = [
    None,
    0,
    10,
    -10,
    20,
    80,
    100,
    -100,
    "0.005",
    "10.01",
    "9.995",
    "33.3333",
    800,
]
_CUSTOMER_IDS = [None, -70, -1, 0, 63, 64, 2**62, *range(1, 60)]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    choice = random.Random(seed).choice
    sales = [_sale(choice) for _ in range(800)]
    duplicate_sale = _sale(choice) | {
        "sale_id": 1,
        "customer_id": 1,
        "product_id": 1,
        "store_id": 1,
    }
    sales += [
        duplicate_sale | {"loaded_at": _random_timestamp(choice)} for _ in range(400)
    ]
    random.Random(seed).shuffle(sales)
    calendar_dates = [
        day
        for day in consecutive_dates("2023-01-01", 731)
        if day.month != 6 and day.day != 13
    ]
    return {
        "fact_sales": sales,
        "sale_corrections": [
            _random_correction(choice, correction_id) for correction_id in range(120)
        ],
        "sales_feed": _random_feed_rows(choice),
        "report_requests": _random_report_requests(choice),
        "fact_inventory": make_records(
            "product_id snapshot_date stock_value",
            *(
                (choice([None, *range(3, 40)]), choice(_DATES), choice(_AMOUNTS))
                for _ in range(70)
            ),
        ),
        "dim_calendar": make_records(
            "cal_date cal_year cal_month",
            *((day, day.year, day.month) for day in calendar_dates),
        ),
        "dim_product": make_records(
            "product_id product_name category",
            *(
                (key, choice([*_TEXT_VALUES, *"abcdefgh"]), choice(_TEXT_VALUES[:8]))
                for key in range(-2, 30)
            ),
        ),
        "dim_store": make_records(
            "store_id store_name region_name",
            *(
                (key, choice(_TEXT_VALUES), choice([None, "Sul", "sul ", ""]))
                for key in range(6)
            ),
        ),
        "dim_customer": make_records(
            "customer_id signup_date status",
            *(
                (
                    choice(_CUSTOMER_IDS[1:]),
                    choice(_DATES),
                    choice([None, "Ativo", "ATIVO", "Ativo ", "x"]),
                )
                for _ in range(90)
            ),
        ),
        "dim_seller": make_records(
            "seller_id store_id hire_date monthly_target",
            *(
                (key, choice([None, 1, 2, 3, 99]), choice(_DATES), target)
                for key, target in enumerate([50, None, 0, 100, -100, 20, 10, 200])
            ),
        ),
        "dim_holiday": make_records(
            "holiday_date holiday_name",
            *(("2024-12-31", name) for name in ("eve", "Eve", _CART, _CIRCLE, "")),
            ("2023-12-31", "eve"),
            ("2025-02-01", "unseen"),
        ),
    }


def _random_timestamp(choice) -> datetime:
    day = choice([datetime(2024, 9, 29), datetime(2024, 10, 1), datetime(2024, 12, 1)])
    return day + timedelta(seconds=choice([-1, 0, 1, 90_000, 900_000]))


def _sale(choice) -> dict:
    return {
        "sale_id": choice([None, *range(1, 60)]),
        "sale_date": choice(
            [choice(_DATES), date(2023, 1, 1) + timedelta(days=choice(range(731)))]
        ),
        "customer_id": choice(
            [choice(_CUSTOMER_IDS), choice(_CUSTOMER_IDS[:12]), choice(range(100, 300))]
        ),
        "product_id": choice([None, *range(1, 34)]),
        "store_id": choice([None, 1, 2, 3, 4, 99]),
        "seller_id": choice([None, *range(1, 9)]),
        "quantity": choice([None, 0, 1, 1, 1, 2, -1]),
        "unit_price": choice([None, 0, 10, 10, 20, 9, "10.50", "9.50", 90, 100]),
        "unit_cost": choice([None, 0, 5, "3.3333"]),
        "discount": choice([None, 0, 0, "0.1", 1, "-0.05", 5, "0.001"]),
        "discount_pct": choice([None, 0, 10, 100]),
        "net_revenue": choice(_AMOUNTS),
        "gross_profit": choice([*_AMOUNTS, 1, "0.1", "0.3"]),
        "loaded_at": _random_timestamp(choice),
    }


def _random_correction(choice, correction_id: int) -> dict:
    return _sale(choice) | {
        "correction_id": correction_id,
        "corrected_at": _random_timestamp(choice),
        "is_void": choice([False, False, True]),
        "sale_id": choice(range(1, 9)),
        "product_id": choice(range(1, 9)),
    }


def _random_feed_rows(choice) -> list[dict]:
    integers = [
        *"123456789",
        "",
        " 7 ",
        '"8"',
        "-0",
        "+1",
        "1.0",
        "2147483648",
        "9" * 19,
        "٣",
    ]
    amounts = [
        *"123456789",
        "",
        "-2.5",
        "1.2345",
        "1.23456",
        '"1,5"',
        ".5",
        "1" + "0" * 14,
        "1e3",
    ]
    dates = ["2024-02-29"] * 9 + [
        "",
        "2024-10-01 10:00",
        "2023-02-29",
        "2024-1-5",
        "0000-01-01",
    ]
    notes = ["", "x", "x", '"a, ""b"""', '"c\\"', '"' + 'long, ""' * 750 + '"']
    notes += ['str"ay', '"open', "a,b"]
    headers = {
        "plain.csv": f"{FEED_HEADER},Observacao",
        "twice.csv": f"{FEED_HEADER},ID_Venda",
        "swapped.csv": f"{FEED_HEADER},Observacao".replace(
            "ID_Produto,Quantidade", "Quantidade,ID_Produto"
        ),
        "short.csv": FEED_HEADER.replace("Lucro_Bruto", "lucro_bruto"),
    }
    rows = []
    for line_id in range(700):
        file_name = choice(list(headers))
        value_pools = [
            integers,
            dates,
            integers,
            integers,
            integers,
            amounts,
            amounts,
            notes,
        ]
        line = choice(
            [*[",".join(map(choice, value_pools))] * 20, None, "", headers[file_name]]
        )
        rows.append(
            (line_id, file_name, _random_timestamp(choice), headers[file_name], line)
        )
    return make_records("line_id file_name received_at header_line csv_line", *rows)


def _random_report_requests(choice) -> list[dict]:
    date_bounds = [
        None,
        None,
        "",
        "",
        *map(str, _DATES[1:]),
        "0001-01-01",
        "9999-12-31",
    ]
    date_bounds += [
        "2023-02-29",
        "2024-1-5",
        " 2024-01-05",
        "2024-01-05\n",
        "0000-01-01",
    ]
    return [
        {
            "request_id": request_id,
            "report_name": choice(
                ["kpis", "kpis", "kpis", "monthly", "top_products", "KPIS"]
            ),
            "start_text": choice(date_bounds),
            "end_text": choice(date_bounds),
            "sale_year": choice([None, 0, 2020, 2023, 2024]),
            "category": choice(_TEXT_VALUES[:9]),
            "row_limit": choice([None, None, -1, 0, 1, 3, 100, 101]),
        }
        for request_id in range(240)
    ]
