"""Explicit schemas for the input tables. No job relies on schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()
PRICE = DecimalType(10, 2)
RATE = DecimalType(18, 2)
MONEY = DecimalType(20, 2)


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


STAGING = _build_schema(
    event_time=TIME,
    event_type=TEXT,
    product_id=LONG,
    category_id=LONG,
    category_code=TEXT,
    brand=TEXT,
    price=PRICE,
    user_id=LONG,
    user_session=TEXT,
)

# The fact table drops the source system's category ID, which is unrelated to the warehouse's.
EVENTS = StructType([field for field in STAGING if field.name != "category_id"])

FEED = StructType([*_build_schema(event_id=LONG, received_at=TIME), *EVENTS])

CSV_LINES = _build_schema(file_name=TEXT, line_no=LONG, line_text=TEXT)

KEYED_EVENTS = _build_schema(
    event_id=LONG,
    event_time=TIME,
    event_type=TEXT,
    product_id=LONG,
    category_id=LONG,
    brand_id=LONG,
    price=PRICE,
    user_id=LONG,
    session_id=LONG,
)

BRANDS = _build_schema(brand_id=LONG, brand_name=TEXT)

CATEGORIES = _build_schema(
    category_id=LONG,
    category_code=TEXT,
    category_level_1=TEXT,
    category_level_2=TEXT,
    category_level_3=TEXT,
)

PRODUCTS = _build_schema(
    product_id=LONG,
    category_id=LONG,
    brand_id=LONG,
    current_price=PRICE,
    total_views=LONG,
    total_carts=LONG,
    total_purchases=LONG,
)

USERS = _build_schema(
    user_id=LONG,
    first_seen=TIME,
    last_seen=TIME,
    total_sessions=LONG,
    total_events=LONG,
    total_purchases=LONG,
)

SESSIONS = _build_schema(
    session_id=LONG,
    user_id=LONG,
    session_start=TIME,
    session_duration_seconds=LONG,
    event_count=LONG,
    has_purchase=BooleanType(),
    total_revenue=PRICE,
)
