"""Edge-case tests that run jobs on small synthetic inputs and compare against hand-calculated results."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from shoptrail.cli import discover_jobs
from tests.comparison import assert_same_rows
from tests.shops import BASE_TIME, make_event, make_session_token, write_shop_tables

MINUTE, HOUR, DAY, TICK = 60, 3600, 86_400, 1e-6
FEBRUARY = datetime(2020, 2, 1)


def after(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def day(offset: int) -> date:
    return BASE_TIME.date() + timedelta(days=offset)


def row(
    kind="view",
    product=1,
    at=0,
    user=1,
    session: int | None = 1,
    price=None,
    code=None,
    **overrides,
) -> dict:
    fields = {
        "user_session": session and make_session_token(session),
        "price": None if price is None else Decimal(price),
    }
    return make_event(
        kind, product, at, user, category_code=code, **fields, **overrides
    )


def make_purchase(price, **overrides) -> dict:
    return row("purchase", price=price, **overrides)


# Maps each job name to (input events or a dict of input tables, expected rows).
CASES = {
    "ordered_funnel": (
        [row(), row("cart"), row("purchase")]
        + [row("view", 2, 5), row("purchase", 2, 6), row("cart", 2, FEBRUARY)]
        + [
            row("cart", 3, 0),
            row("view", 3, 1),
            row("purchase", 3, 2),
            row("view", 4, session=None),
        ],
        [("2020-01", 3, 2, 1, Decimal("33.33"))],
    ),
    "cart_recovery": (
        [
            row("cart", 1, price=3),
            row("cart", 1, price=5),
            row("purchase", 1, 168 * HOUR, session=None),
        ]
        + [
            row("cart", 2),
            row("purchase", 2, 168 * HOUR + TICK, session=2),
            row("cart", 3),
            row("purchase", 3),
        ]
        + [row("cart", 4, 0), row("purchase", 4, 1), row("cart", 4, 2)],
        [
            (1, make_session_token(1), 1, BASE_TIME, 5, after(168 * HOUR)),
            (1, make_session_token(1), 2, BASE_TIME, None, None),
        ]
        + [(1, make_session_token(1), 4, after(2), None, None)],
    ),
    "purchase_last_view": (
        [
            row(at=-DAY, price=1),
            row(price=7),
            row(price=6, session=None),
            row(),
            row(at=TICK, price=2),
        ]
        + [make_purchase(9), make_purchase(9), make_purchase(None, product=2)],
        [(1, 1, BASE_TIME, 9, 4, after(-DAY), BASE_TIME, 6)] * 2
        + [(1, 2, BASE_TIME, None, 0, None, None, None)],
    ),
    "session_paths": (
        [row("purchase"), row("cart"), row(), row(at=1), row(at=2)]
        + [
            row(session=2),
            row("wishlist", at=1, session=2),
            row(at=2, session=2),
            row(session=3),
        ]
        + [row("View", session=4), row("cart", session=None)],
        [("view>cart>purchase>view", 4, 1, 1), ("view", 1, 2, 1)],
    ),
    "inactivity_visits": (
        [
            row(),
            make_purchase(4, at=30 * MINUTE, session=2),
            make_purchase(None, at=HOUR + TICK, session=None),
        ],
        [
            (1, 1, BASE_TIME, after(30 * MINUTE), 2, 2, 4),
            (1, 2, after(HOUR + TICK), after(HOUR + TICK), 1, 0, 0),
        ],
    ),
    "concurrent_sessions": (
        [
            row(),
            row(at=HOUR),
            row(at=5, session=2),
            row(at=9, session=3),
            row(at=HOUR, user=2),
        ]
        + [row(at=HOUR + TICK, user=3), row(at=5, session=None)],
        [(BASE_TIME, 3, 2, after(5)), (after(HOUR), 2, 2, after(HOUR))],
    ),
    "crawler_days": (
        [row()] * 19
        + [row("purchase", 2, MINUTE - TICK), row(at=HOUR)]
        + [row(user=2)] * 19
        + [row(at=MINUTE, user=2)]
        + [row(at=12 * HOUR - 1, user=3), row(at=12 * HOUR, user=3)] * 10,
        [(1, day(0), 20, 21, 2, 1)],
    ),
    "cohort_retention": (
        [
            row(at=-2.5 * DAY),
            row(user=2),
            row(at=4.5 * DAY - TICK, user=3),
            make_purchase(1, at=4.5 * DAY),
        ]
        + [row(at=21 * DAY, user=2)],
        [
            (day(-2), 0, 3, 3, 0, 100),
            (day(-2), 1, 3, 1, 1, Decimal("33.33")),
            (day(-2), 3, 3, 1, 0, Decimal("33.33")),
        ],
    ),
    "rolling_active_users": (
        [
            make_purchase(1),
            *(row(at=offset * DAY, user=2) for offset in (6, 7, 29, 30)),
        ],
        [
            (day(0), 1, 1, 1, 1),
            (day(6), 1, 2, 2, 1),
            (day(7), 1, 1, 2, 1),
            (day(29), 1, 1, 2, 1),
        ]
        + [(day(30), 1, 1, 1, 0)],
    ),
    "buyer_rfm_scores": (
        [
            make_purchase(5),
            make_purchase(5),
            make_purchase(10, user=2),
            make_purchase(None, at=DAY, user=3),
            row(at=3 * DAY, user=4),
        ],
        [(1, 3, 2, 10, 1, 4, 2), (2, 3, 1, 10, 1, 1, 2), (3, 2, 1, 0, 4, 1, 1)],
    ),
    "category_funnel_rollup": (
        [
            make_purchase(2, code="a..c.d"),
            row(code="a"),
            row("cart", user=2, code=""),
            row("wishlist", user=3),
        ],
        [
            (0, "", 1, 1, 1, 3, 1, 2),
            (1, "a", 1, 0, 1, 1, 1, 2),
            (1, "Uncategorized", 0, 1, 0, 2, 0, 0),
        ]
        + [(2, "a.", 0, 0, 1, 1, 1, 2), (3, "a..c", 0, 0, 1, 1, 1, 2)],
    ),
    "brand_trend_spikes": (
        [row(brand="a")] * 112
        + [row(at=28 * DAY, brand="a")] * 12
        + [row(at=29 * DAY, brand="a")] * 10
        + [row()],
        [("a", day(0), 112, 112.0, None, False)]
        + [
            (
                "a",
                day(offset),
                0,
                112 / (offset + 1) if offset < 7 else 0.0,
                None,
                False,
            )
            for offset in range(1, 28)
        ]
        + [
            ("a", day(28), 12, 12 / 7, 4.0, False),
            ("a", day(29), 10, 22 / 7, 12 / 28, True),
        ],
    ),
    "category_brand_share": (
        [make_purchase(1, brand=brand, code="x.y") for brand in "abcdef"]
        + [
            make_purchase(None, at=FEBRUARY, brand="f", code="x"),
            make_purchase(3, brand=""),
            make_purchase(50, code="x"),
        ],
        [
            ("2020-01", "x", rank, brand, 1, Decimal("16.67"), None)
            for rank, brand in enumerate("abcde", 1)
        ]
        + [
            ("2020-02", "x", 1, "f", 0, 0, 6),
            ("2020-01", "Uncategorized", 1, "", 3, 100, None),
        ],
    ),
    "product_price_history": (
        [
            row(price=5),
            row(price=3),
            row(at=1),
            row(at=2, price=5),
            row(at=3, price=-1),
            row(at=4, price=5),
        ]
        + [row(product=2)],
        [
            (1, BASE_TIME, after(3), 5, 2),
            (1, after(3), after(4), -1, 1),
            (1, after(4), None, 5, 1),
        ],
    ),
    "price_sensitivity": (
        [
            row("view", product, n * DAY, price=1 + n % 2)
            for product in (1, 2)
            for n in range(11 - product)
        ]
        + [row("cart", 1, offset * DAY) for offset in range(0, 10, 2)],
        [(1, 10, -1 / math.log(2), 1.0)],
    ),
    "frequent_category_sets": (
        [
            make_purchase(1, user=n, code=code)
            for n, codes in enumerate(["abc", "abc", "abb", "Ab", [""]])
            for code in codes
        ],
        [(["a", "b"], 2, 3, 0.75)],
    ),
    "product_dimension_drift": (
        {
            "shop_events": [
                row(brand="b", price=10, code="x"),
                row(brand="B", price="7.5"),
                row(at=1, brand=""),
            ],
            "stored_brands": [(1, "b")],
            "stored_products": [(1, 99, 1, Decimal("7.50"))] * 2,
        },
        [(1, "brand", "b", "B", BASE_TIME), (1, "category", None, "x", BASE_TIME)],
    ),
    "daily_product_stats": (
        [
            row(),
            row(),
            row("cart", at=12 * HOUR - TICK),
            row("purchase", at=12 * HOUR),
            row("View", 2),
        ],
        [(day(0), 1, 2, 1, 0), (day(1), 1, 0, 0, 1), (day(0), 2, 0, 0, 0)],
    ),
    "daily_brand_stats": (
        {
            "keyed_events": [
                row(brand_id=1),
                row("cart", brand_id=2),
                row(brand_id=9),
                row(),
                row("x", brand_id=3),
            ],
            "stored_brands": [(1, "a"), (2, "a"), (3, "A")],
        },
        [(day(0), "a", 1, 1, 0), (day(0), "A", 0, 0, 0)],
    ),
    "brand_purchase_totals": (
        [
            make_purchase(1, brand="a"),
            make_purchase(1, brand="a", at=DAY),
            row("PURCHASE", brand="A"),
            make_purchase(1, brand=""),
            make_purchase(1),
        ],
        [("a", 2), ("A", 0), ("", 1)],
    ),
    "key_violations": (
        {
            "stored_brands": [(1, "a"), (2, "a"), (3, "A")],
            "stored_users": [(None,), (5,), (5,), (5,), (6,)],
        },
        [("stored_brands", "brand_name", "a", 2), ("stored_users", "user_id", None, 1)]
        + [("stored_users", "user_id", "5", 3)],
    ),
    "orphan_rows": (
        {
            "stored_products": [(1, None, 7)] * 2,
            "keyed_events": [row(user=4)],
            "stored_sessions": [(1, None, BASE_TIME)],
        },
        [("stored_products", "brand_id", 7, 2), ("keyed_events", "user_id", 4, 1)],
    ),
    "event_profile": (
        [
            row(brand="", price=1),
            row(product=2, brand="a", code="x", session=None),
            row(at=FEBRUARY, brand="a"),
        ],
        [("2020-01", 2, 2, 1, 1, 2, 0, 1, 1, 1), ("2020-02", 1, 1, 0, 1, 1, 0, 1, 1, 0)]
        + [("all", 3, 2, 1, 1, 2, 0, 2, 2, 1)],
    ),
    "duplicate_events": (
        [make_purchase("2.5")] * 3
        + [make_purchase("2.5", category_id=1), row(session=None), row(session=None)],
        [("2020-01", "purchase", 4, 2, 2, 3, 5), ("2020-01", "view", 2, 1, 1, 2, 0)],
    ),
    "price_outliers": (
        [
            row(price=10),
            row(price=10),
            make_purchase(100),
            row(price="99.99"),
            row(price=1),
            row(price="1.01"),
        ]
        + [make_purchase(0, product=2)],
        [
            (1, "2020-01", 100, 10, "too_high", 1, 1, 90),
            (1, "2020-01", 1, 10, "too_low", 1, 0, 0),
        ]
        + [(2, "2020-01", 0, None, "not_positive", 1, 1, None)],
    ),
    "split_sessions": (
        [
            row(at=FEBRUARY + timedelta(seconds=offset))
            for offset in (-10, -TICK, 0, 4.5)
        ]
        + [row(session=2)],
        [(1, 2, 10, 15, 4)],
    ),
    "feed_lateness": (
        {
            "event_feed": [
                row(at=at, event_id=event_id, received_at=BASE_TIME)
                for event_id, at in [
                    (1, -2 * HOUR),
                    (1, -2 * HOUR),
                    (2, -2 * HOUR - TICK),
                    (3, 1),
                    (4, -20 * DAY),
                ]
            ]
        },
        [(day(0), 4, 1, 1, 2, 1, 20 * DAY)],
    ),
    "landing_products": (
        [
            row(),
            row(at=1),
            row(product=2, session=2),
            row(session=2),
            make_purchase(3, product=9, at=-1, session=3),
        ]
        + [row(session=3), row("cart", session=4)],
        [(1, 3, 1, 1, 3, Decimal("33.33"))],
    ),
    "brand_switching": (
        [
            make_purchase(1, at=at, brand=brand, code="x")
            for at, brand in zip([0, 0, 1, 2, 3, 3], [*"aaa", "", *"ba"])
        ],
        [
            ("x", "a", "a", 2, 1, Decimal("66.67")),
            ("x", "a", "b", 1, 1, Decimal("33.33")),
        ],
    ),
    "product_revenue_classes": (
        [
            make_purchase(40),
            make_purchase(40),
            make_purchase(15, product=2),
            make_purchase(5, product=3),
            make_purchase(0, product=4),
        ],
        [(1, 2, 80, 80, "A"), (2, 1, 15, 95, "B"), (3, 1, 5, 100, "C")],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all cases concurrently, dropping session_id because hashes can't be calculated by hand."""

    def run_case(name: str, input_dir) -> list:
        inputs, _ = CASES[name]
        shop = write_shop_tables(
            input_dir,
            **(inputs if isinstance(inputs, dict) else {"shop_events": inputs}),
        )
        return discover_jobs()[name](spark, shop).drop("session_id").collect()

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), CASES[name][1])
