"""A small edge-case shop dataset: nulls, duplicates, orphans, ties, extreme values and hot keys.

All names, addresses and malformed text are synthetic test data.
"""

import random
from datetime import UTC, date, datetime, timedelta

from tillbook.schemas import (
    CUSTOMER_INTAKE,
    CUSTOMERS,
    ITEM_ENTRIES,
    ITEM_INTAKE,
    ITEMS,
    ORDER_UPDATES,
    ORDERS,
    PRODUCTS,
    RETURNS,
    Table,
)

EDGE_CASE_STRINGS = [
    "a, b",
    'say "hi"',
    '"',
    '""',
    "back\\slash",
    "ends in \\",
    '\\"',
    "#hash",
    "null",
    "\\N",
    "two\nlines",
    "two\r\nlines",
    "carriage\rreturn",
    "\n",
    "ends in\r",
    "\x00first",
    "in\x00side",
    "next\x85line",
    "line\u2028break",
    "  padded  ",
    "\ttabbed",
    " ",
    "no-break\u00a0",
    "Zoë 🌿",
    "ｚ",
    "名前",
    "\ufeffmark",
]

_DAYS = [
    None,
    date(2000, 1, 1),
    date(2021, 12, 31),
    date(2022, 1, 1),
    date(2023, 2, 28),
    date(2024, 2, 28),
    date(2024, 2, 29),
    date(2024, 6, 30),
    date(2024, 7, 1),
    date(2024, 11, 30),
    date(2024, 12, 1),
    date(2024, 12, 31),
    date(2025, 1, 5),
]
_GENDERS = ["Male", "Female", "Female", "Other", " male", "FEMALE\u00a0", "", None]
_SEGMENTS = [
    "Consumer",
    "Corporate",
    "Corporate",
    "Home Office",
    "\tCORPORATE",
    "vip",
    None,
]
_REGIONS = [
    "Coast",
    "Highlands",
    "Highlands",
    " hIGHLANDS ",
    "mid-lakes",
    "All",
    " ",
    "",
    None,
]
_SHIP_MODES = ["Standard Class", "Standard Class", "Same Day", "same day", "", None]
_CATEGORIES = [
    "Apparel",
    "Gadgets",
    "Pantry",
    "apparel\u00a0",
    "toys & games",
    "*",
    "",
    None,
]
_SUB_CATEGORIES = [
    "t-shirts",
    "4k tv",
    "men's wear",
    "CAFÉ ROASTS",
    "T-Shirts",
    "",
    None,
]
_PRICES = [None, "-5", "-0.01", "0", "0.01", *["10.05"] * 6, "20", "999.99"]
_DISCOUNTS = [None, "-0.05", *["0"] * 6, "0.1", "0.1", "0.5", "0.99", "1", "5"]
_DELAYS = [
    timedelta(0),
    timedelta(days=1),
    timedelta(days=1, microseconds=1),
    timedelta(days=6),
]

_CUSTOMER_IDS = [-3, 0, *range(1, 58), 2**53 + 1]
_PRODUCT_IDS = [*(f"P{n}" for n in range(300)), "p1", "P1 ", "", "ｚ", "🌿", "P" * 21]
_ORDER_IDS = [*(f"O{n}" for n in range(260)), "o1", "O1 ", "", "it's", "O" * 21]
_HUGE_ORDER, _STUCK_ORDER = "O7", "O8"


def generate_edge_case_tables(seed: int = 1) -> dict[Table, list[dict]]:
    rng = random.Random(seed)
    builders = {
        CUSTOMERS: _customers,
        PRODUCTS: _products,
        ORDERS: _orders,
        ITEMS: _generate_items,
        RETURNS: _returns,
        ORDER_UPDATES: _generate_order_updates,
        CUSTOMER_INTAKE: _generate_signup_forms,
        ITEM_INTAKE: _generate_text_lines,
    }
    tables = {table: build(rng) for table, build in builders.items()}
    for rows in tables.values():
        rng.shuffle(rows)
    return {**tables, ITEM_ENTRIES: _generate_item_entries(rng, tables[ITEMS])}


def _generate_item_entries(rng: random.Random, items: list[dict]) -> list[dict]:
    cutoff = datetime(2025, 2, 1, tzinfo=UTC)
    timestamps = [
        None,
        cutoff - timedelta(days=400),
        cutoff,
        cutoff + timedelta(microseconds=1),
    ]
    item_ids = [item["item_id"] for item in items[10:]] + [10**12]
    return [
        {"item_id": item_id, "entered_at": rng.choice(timestamps)}
        for item_id in item_ids
    ]


def _customers(rng: random.Random) -> list[dict]:
    customers = [
        {
            "customer_id": customer_id,
            "customer_name": rng.choice(
                [*EDGE_CASE_STRINGS, "", "Ann", "ann ", "Ann", "n" * 101]
            ),
            "email": rng.choice(
                [None, "", " ", " A@SHOP.EXAMPLE", f"{customer_id}@shop.example"]
            ),
            "gender": rng.choice(_GENDERS),
            "age": rng.choice(
                [None, -1, 0, 1, 25, 26, 35, 36, 45, 46, 60, 61, 100, 101]
            ),
            "city": rng.choice([None, "", "Port", "PORT\t", "Hill"]),
            "state": rng.choice([None, "North", "north", "South"]),
            "country": rng.choice([None, "India", "🌿" * 100]),
            "segment": rng.choice(_SEGMENTS),
        }
        for customer_id in _CUSTOMER_IDS
    ]
    # Chain duplicate accounts in random order, matching alternately on email and (name, city, age).
    for i, customer in enumerate(rng.sample(customers, 14)):
        match_fields = {
            "customer_name": f"Twin {(i + 1) // 2}",
            "city": "Port",
            "age": 30,
        }
        customer.update(match_fields, email=f"chain{i // 2}@shop.example")
    return customers


def _products(rng: random.Random) -> list[dict]:
    return [
        {
            "product_id": product_id,
            "product_name": rng.choice(
                [*EDGE_CASE_STRINGS, "Lamp", "Lamp", "lamp", "n" * 201]
            ),
            "category": rng.choice(_CATEGORIES),
            "sub_category": rng.choice(_SUB_CATEGORIES),
            "brand": rng.choice([None, "", "Acme"]),
            "cost_price": rng.choice(
                [None, "0", "0.01", "7", "7", "3.33", "12.5", "-2"]
            ),
            "selling_price": rng.choice([None, "10"]),
        }
        for product_id in _PRODUCT_IDS
    ]


def _generate_order(rng: random.Random) -> dict:
    random_date = date(2022, 1, 1) + timedelta(days=rng.randrange(1096))
    order_date = rng.choice([rng.choice(_DAYS), random_date])
    ship_date = (order_date or random_date) + timedelta(days=rng.randint(-2, 9))
    return {
        "customer_id": rng.choice([1, *rng.choices([*_CUSTOMER_IDS, None, 999], k=2)]),
        "order_date": order_date,
        "ship_date": rng.choice([None, ship_date, ship_date]),
        "ship_mode": rng.choice(_SHIP_MODES),
        "region": rng.choice(_REGIONS),
    }


def _orders(rng: random.Random) -> list[dict]:
    orders = {
        order_id: {"order_id": order_id, **_generate_order(rng)}
        for order_id in _ORDER_IDS
    }
    orders[_HUGE_ORDER]["customer_id"] = 2
    return list(orders.values())


def _generate_items(rng: random.Random) -> list[dict]:
    popular_product_ids = [*_PRODUCT_IDS[:8], *_PRODUCT_IDS[-6:], None, "unknown"]
    items = [
        {
            "order_id": rng.choice([*_ORDER_IDS[5:], None, "unknown", "N1", "N2"]),
            "product_id": rng.choice(["P0", *rng.choices(popular_product_ids, k=2)]),
            "quantity": rng.choice([None, -1, 0, *[1] * 6, 2, 2, 3, 3, 7, 100_000]),
            "unit_price": rng.choice(_PRICES),
            "discount": rng.choice(_DISCOUNTS),
        }
        for _ in range(900)
    ]
    defaults = {"quantity": 1, "unit_price": "20", "discount": "0"}
    items += [
        {"order_id": _HUGE_ORDER, "product_id": product_id, **defaults}
        for product_id in _PRODUCT_IDS
    ]
    for order_id in _ORDER_IDS[9:17]:
        items += [
            {"order_id": order_id, "product_id": f"P{n}", **defaults} for n in range(5)
        ]
    max_price_item = {**defaults, "unit_price": "99999999.99"}
    items.append({"order_id": _HUGE_ORDER, "product_id": "P9", **max_price_item})
    items += rng.choices(items, k=60)
    return [{**item, "item_id": 3 * i - 10} for i, item in enumerate(items)]


def _returns(rng: random.Random) -> list[dict]:
    return [
        {
            "return_id": return_id,
            "order_id": rng.choice([*_ORDER_IDS[::3], *["O9"] * 20, None, "unknown"]),
            "return_date": rng.choice(_DAYS),
            "reason": rng.choice(
                [None, "", "\u2003", "Too small", " TOO SMALL\n", "why " * 900]
            ),
        }
        for return_id in range(90)
    ]


def _generate_order_updates(rng: random.Random) -> list[dict]:
    start = datetime(2025, 1, 11, tzinfo=UTC)
    order_states = [_generate_order(rng) for _ in range(3)] + [{}]
    recent_order_ids = [*_ORDER_IDS[-30:], "N1", "N2"]
    changes = []
    for update_id in range(240):
        changed_at = start + timedelta(minutes=30 * rng.randrange(40))
        change_type = rng.choice(
            ["insert", "update", "update", "update", "delete", "DELETE"]
        )
        changes.append(
            {
                "update_id": update_id,
                "order_id": rng.choice(
                    [_STUCK_ORDER, *rng.choices(recent_order_ids, k=2)]
                ),
                "change_type": change_type,
                "changed_at": changed_at,
                "received_at": changed_at + rng.choice(_DELAYS),
                **({} if change_type == "delete" else rng.choice(order_states)),
            }
        )
    return changes + rng.choices(changes, k=20)


def _generate_signup_forms(rng: random.Random) -> list[dict]:
    valid = {
        "customer_name": "Ann",
        "gender": "Female",
        "age": "30",
        "join_date": "2024-02-29",
    }
    variations = {
        "customer_name": [None, "", " ", "🌿" * 100, "n" * 101, "two\nlines"],
        "email": ["", "e" * 150, "e" * 151],
        "gender": [None, "", "female", "Female "],
        "age": [None, "", "-3", "007", "+4", " 41", "41\n", "2e1", "3.0", "४२", "-"]
        + ["2147483647", "2147483648", "-2147483648", "0" * 40 + "7"],
        "country": ["", "Veldoria", "c" * 101],
        "segment": ["Home Office", "home office"],
        "join_date": [
            None,
            "",
            "2023-02-29",
            "2025-1-15",
            "2025-01-20 09:30",
            "0000-00-00",
        ]
        + [
            "0000-01-01",
            "1582-10-10",
            "9999-12-31",
            "2025-13-01",
            "2025-01-15\n",
            "2025",
        ],
    }
    forms = [
        {**valid, name: value}
        for name, options in variations.items()
        for value in options
    ]
    rows = [
        {**form, "intake_id": 2 * i} for i, form in enumerate([valid, valid, *forms])
    ]
    return rows + rng.choices(rows, k=8)


def _generate_text_lines(rng: random.Random) -> list[dict]:
    lines = [
        None,
        "",
        ",,",
        ",,,",
        ",,,,",
        ",,,,,",
        "O1;P1;1;10",
        "x," * 5000,
        "order_id,product_id,quantity,unit_price,discount",
        "O1,P1,1,10",
        "O1,P1,1,10,",
        "O1,P1,1,10,0.1",
        "O1,P1,-2,-0.50,-0.05",
        "O1,P1,,,",
        "O1,P1,1.0,10",
        "O1,P1,1,10.",
        "O1,P1,1,.5",
        "O1,P1,1,1.234",
        "O1,P1,1,1e3",
        "O1,P1,2147483648,1",
        "O1,P1,1,99999999.99,99.99",
        "O1,P1,1,100000000",
        "O1,P1,1,1,100",
        "O1,P1,1," + "0" * 60 + "1.5",
        "O1,P1,1," + "9" * 60,
        "O1,P1,-0,-0.00",
        "O1,P1,1,10\n",
        "unknown,unknown,1,10",
        "unknown,P1,x,10",
        " O1,P1,1,10",
        "O1,P1  ,1,10",
        "O1 ,p1,1,10",
    ]
    rows = [{"intake_id": 100 - i, "line": line} for i, line in enumerate(lines)]
    return rows + rng.choices(rows, k=6)
