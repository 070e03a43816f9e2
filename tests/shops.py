"""Test data builders for the shop tables. All events, names and malformed lines are synthetic."""

import csv
import hashlib
import io
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail import schemas

TABLE_SCHEMAS = {
    "shop_events": schemas.STAGING,
    "csv_lines": schemas.CSV_LINES,
    "event_feed": schemas.FEED,
    "keyed_events": schemas.KEYED_EVENTS,
    "stored_brands": schemas.BRANDS,
    "stored_categories": schemas.CATEGORIES,
    "stored_products": schemas.PRODUCTS,
    "stored_users": schemas.USERS,
    "stored_sessions": schemas.SESSIONS,
}

BASE_TIME = datetime(2020, 1, 15, 12)
CSV_HEADER = ",".join(schemas.STAGING.names)


def make_session_token(number: int) -> str:
    return f"abcdef00-0000-4000-8000-{number:012x}"


def make_event(
    kind: str = "view",
    product: int = 1,
    at: float | datetime = 0,
    user: int = 1,
    **overrides,
) -> dict:
    """Build an event, by default for user 1 and session 1. ``at`` is a datetime or seconds after ``BASE_TIME``."""
    event_time = at if isinstance(at, datetime) else BASE_TIME + timedelta(seconds=at)
    base_fields = {
        "event_time": event_time,
        "event_type": kind,
        "product_id": product,
        "user_id": user,
    }
    return {
        "user_session": make_session_token(1),
        "received_at": event_time,
        **base_fields,
        **overrides,
    }


def make_arrow_table(rows: Iterable[Mapping | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: Iterable, schema: StructType = schemas.STAGING
) -> DataFrame:
    """Build a DataFrame from rows, filling omitted columns with null."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_shop_tables(data_dir: Path, **tables: Iterable) -> str:
    """Write every shop table as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


_EVENT_TYPES = (
    ["view"] * 9 + ["cart"] * 4 + ["purchase"] * 4 + ["View", "cart ", "wishlist"]
)
_BRANDS = [
    "quelvorn",
    "QUELVORN",
    "quelvorn ",
    "",
    None,
    "NA",
    'say "hi", twice',
    "é",
    "～",
    "🛒",
    "Zed",
]
_CATEGORY_CODES = [
    "a.b.c",
    "a.b.c.d",
    "a.b",
    "a",
    "A.b",
    "a..c",
    ".b",
    "b.",
    "",
    None,
    "Uncategorized",
    "ü,x.y",
]
_PRICES = [
    None,
    "0.00",
    "-3.50",
    "0.01",
    "9.99",
    "9.99",
    "10.00",
    "125.55",
    "99999999.99",
]
_USER_IDS = [-7, 0, 1, 2, 3, 4, 5, 23, 123, 2**62]
_PRODUCT_IDS = [-1, 0, 1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 2**63 - 1]
_SESSION_TOKENS = [
    None,
    "",
    "x",
    "x1",
    make_session_token(1).upper(),
    "00000000-0000-0000-0000-000000000000",
]

# Gaps between events, at and just above the thresholds that the jobs use.
_EVENT_GAPS_SECONDS = [
    0,
    0,
    0,
    0.5,
    1,
    1.499999,
    59.999999,
    60,
    300,
    300.000001,
    1800,
    1800.001,
    3600,
    3600.001,
]

# Session start times near month ends, a midnight DST gap, a leap day and the models' cutoffs.
_START_TIMES = [
    datetime(2019, 10, 1),
    datetime(2019, 10, 5, 23, 50),
    datetime(2019, 10, 31, 23, 30),
    datetime(2019, 12, 31, 23, 59),
    datetime(2020, 2, 29, 23),
    datetime(2020, 3, 31, 23, 55),
    *(datetime(2020, 4, day, 9) for day in range(2, 26)),
]

_LINE_CORRUPTIONS = [
    lambda line: "",
    lambda line: " \t",
    lambda line: line + "\r",
    lambda line: line.replace(",", "\r,", 1),
    lambda line: line + ",extra",
    lambda line: line[:30],
    lambda line: line + '"',
    lambda line: CSV_HEADER,
    lambda line: line[line.index(",") :],
    lambda line: "2019-02-29" + line[10:],
    lambda line: "1492" + line[4:],
    lambda line: " " + line,
    lambda line: line + "g",
    lambda line: line.replace(",", ",\u0001" + "y" * 20, 1),
]


def make_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate all nine tables from low-cardinality values to force ties and key collisions."""
    rng = Random(seed)
    events = _make_edge_case_events(rng, 150)
    burst_events = [
        make_event(
            product=n % 70, at=n * 1.5, user=99, user_session=make_session_token(99)
        )
        for n in range(150)
    ]
    return {
        "shop_events": _add_duplicates(rng, events + burst_events),
        "csv_lines": _make_edge_case_csv_lines(rng),
        "event_feed": _make_edge_case_feed(rng),
        "keyed_events": [
            {
                **row,
                "event_id": n,
                "brand_id": rng.choice([None, 1, 2, 3, 9]),
                "session_id": n % 5,
            }
            for n, row in enumerate(events[:200])
        ],
        "stored_brands": [
            (1, "quelvorn"),
            (2, "quelvorn"),
            (3, "QUELVORN"),
            (5, ""),
            (7, "unsold"),
        ],
        "stored_categories": [
            (1, "a.b.c", "a", "b", "c"),
            (2, "a.b.c", "a", "b", "c"),
            (3, ".b", "", "b", None),
            (6, None, None, None, None),
            (4, None, None, None, None),
        ],
        "stored_products": _add_duplicates(
            rng,
            [
                (1, 1, 1, Decimal("9.99"), 5, 4, 3),
                (2, 3, 5, None, None, None, None),
                (3, 77, 77, Decimal("-3.50"), 0, None, 1),
                (0, None, None, Decimal("7.50"), 1, 1, 1),
                (404, 4, 3, Decimal("1.00"), None, 2, 0),
            ],
        ),
        "stored_users": _add_duplicates(
            rng,
            [(1, BASE_TIME, BASE_TIME, 1, 2, 3), (2,), (404, None, BASE_TIME, None, 1)],
        ),
        "stored_sessions": _add_duplicates(rng, _make_edge_case_sessions(rng, events)),
    }


def _add_duplicates(rng: Random, rows: list) -> list:
    with_duplicates = rows + rng.choices(rows, k=len(rows) // 8 + 1)
    return rng.sample(with_duplicates, len(with_duplicates))


def _make_edge_case_events(
    rng: Random, num_sessions: int, session_tokens: list | None = None
) -> list[dict]:
    rows = []
    for session_index in range(num_sessions):
        event_time = rng.choice(_START_TIMES)
        user_id = rng.choice(_USER_IDS)
        session_token = (
            rng.choice(session_tokens or _SESSION_TOKENS)
            if rng.random() < 0.2
            else make_session_token(session_index)
        )
        for _ in range(rng.choice([1, 2, 5, 9, 20])):
            price = rng.choice(_PRICES)
            overrides = {
                "user_session": session_token,
                "category_id": rng.choice([None, 1, 1]),
                "category_code": rng.choice(_CATEGORY_CODES),
                "brand": rng.choice(_BRANDS),
                "price": price and Decimal(price),
            }
            rows.append(
                make_event(
                    rng.choice(_EVENT_TYPES),
                    rng.choice(_PRODUCT_IDS),
                    event_time,
                    user_id,
                    **overrides,
                )
            )
            event_time += timedelta(seconds=rng.choice(_EVENT_GAPS_SECONDS))
    return rows


def _make_edge_case_feed(rng: Random) -> list[dict]:
    delays = [0, 0.001, 5, 5, 900, 7200, -7200, 7200.001, -7200.001, 4_000_000]
    rows = [
        {
            **row,
            "event_id": n,
            "received_at": row["event_time"] + timedelta(seconds=rng.choice(delays)),
        }
        for n, row in enumerate(_make_edge_case_events(rng, 120))
    ]
    return _add_duplicates(rng, rows)


def _make_edge_case_sessions(rng: Random, events: list[dict]) -> list[tuple]:
    session_keys = sorted(
        {f"{row['user_session']}{row['user_id']}" for row in events[:200]} | {"gone"}
    )
    return [
        (
            int(hashlib.md5(key.encode()).hexdigest()[:15], 16),
            rng.choice([None, *_USER_IDS]),
            BASE_TIME,
            rng.choice([None, 0, 99_999]),
            rng.choice([None, 3]),
            rng.choice([None, True, False]),
            rng.choice([None, Decimal("0.05")]),
        )
        for key in session_keys
    ]


def _make_edge_case_csv_lines(rng: Random) -> list[tuple]:
    def make_export_lines(
        columns: list[str], null_value: str = "", num_sessions: int = 8
    ) -> list[str]:
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator="\n")
        writer.writerow(columns)
        for row in _make_edge_case_events(
            rng, num_sessions, [None, make_session_token(1).upper()]
        ):
            row["event_time"] = (
                f"{row['event_time']:%Y-%m-%d %H:%M:%S}{rng.choice(['', ' UTC'])}"
            )
            writer.writerow(
                null_value if row.get(name) is None else row[name] for name in columns
            )
        return buffer.getvalue().splitlines()

    staging_columns = schemas.STAGING.names
    corrupted_lines = [
        rng.choice(_LINE_CORRUPTIONS)(line) if n % 2 else line
        for n, line in enumerate(make_export_lines(staging_columns))
    ]
    lines_by_file = {
        "sound.csv": make_export_lines(staging_columns, num_sessions=100),
        "_a b+100%41/[ü]*.csv": make_export_lines(staging_columns),
        "tokens.csv": make_export_lines(staging_columns, "N/A"),
        "reordered.csv": make_export_lines(staging_columns[::-1]),
        "narrow.csv": make_export_lines(
            ["user_id", "note", "event_time", "product_id", "event_type"]
        ),
        "damaged.csv": corrupted_lines,
        "header-only.csv": [CSV_HEADER],
    }
    rows = [
        (name, n, line)
        for name, lines in lines_by_file.items()
        for n, line in enumerate(lines, 1)
    ]
    rows += [
        ("headless.csv", n, line)
        for n, line in enumerate(make_export_lines(staging_columns)[1:], 2)
    ]
    return rng.sample(rows, len(rows))
