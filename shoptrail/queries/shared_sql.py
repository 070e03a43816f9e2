"""DuckDB SQL fragments shared by the jobs' queries."""


def ratio(numerator: str, denominator: str) -> str:
    """Build SQL for an exact ratio, rounded half away from zero to two decimals; null for a zero denominator."""
    scaled_num = f"(({numerator}) * 100)::HUGEINT"
    scaled_denom = f"nullif((({denominator}) * 100)::HUGEINT, 0)"
    hundredths = (
        f"(200 * abs({scaled_num}) + abs({scaled_denom})) // (2 * abs({scaled_denom}))"
    )
    return f"((sign({scaled_num}) * sign({scaled_denom}) * ({hundredths}))::DECIMAL(20, 0) * 0.01)::DECIMAL(18, 2)"


def stage_counts(prefix: str = "") -> str:
    """Build SQL aggregates that count view, cart and purchase events."""
    return ", ".join(
        f"count(*) FILTER (event_type = '{stage}') AS {prefix}{stage}s"
        for stage in ("view", "cart", "purchase")
    )


MONTH = "strftime(event_time, '%Y-%m')"
IS_STAGE = "event_type IN ('view', 'cart', 'purchase')"
STAGE_ORDER = "list_position(['view', 'cart', 'purchase'], event_type)"
REVENUE = "coalesce(sum(price) FILTER (event_type = 'purchase'), 0)::DECIMAL(20, 2)"
SESSION_ID = "('0x' || substr(md5(user_session || user_id), 1, 15))::BIGINT"
EVENT_COLUMNS = "event_time, event_type, product_id, category_code, brand, price, user_id, user_session"

FEED_EVENTS = "(SELECT DISTINCT * FROM event_feed)"
ALL_EVENTS = f"""(
    SELECT {EVENT_COLUMNS} FROM shop_events UNION ALL SELECT {EVENT_COLUMNS} FROM {FEED_EVENTS})"""


def partial_sessions(events: str = "shop_events") -> str:
    """Build a query that aggregates events to one row per session and month."""
    return f"""
    SELECT {MONTH} AS event_month, {SESSION_ID} AS session_id, user_id,
        min(event_time) AS session_start,
        (epoch_us(max(event_time)) - epoch_us(min(event_time)) + 500000) // 1000000
            AS session_duration_seconds,
        count(*) AS event_count, bool_or(event_type = 'purchase') AS has_purchase,
        {REVENUE} AS total_revenue
    FROM {events} WHERE user_session IS NOT NULL GROUP BY {MONTH}, user_session, user_id"""


SESSION_MERGE_AGGREGATES = """
    min(session_start) AS session_start, max(session_duration_seconds) AS session_duration_seconds,
    sum(event_count)::BIGINT AS event_count, bool_or(has_purchase) AS has_purchase,
    sum(total_revenue)::DECIMAL(20, 2) AS total_revenue"""


def sessions(events: str = "shop_events") -> str:
    """Build a query that aggregates events to one row per session."""
    return f"SELECT session_id, user_id, {SESSION_MERGE_AGGREGATES} FROM ({partial_sessions(events)}) GROUP BY 1, 2"


def segments(sessions_query: str) -> str:
    """Build a query that aggregates sessions for purchasers, non-purchasers and all users."""
    return f"""
    SELECT user_type, count(DISTINCT user_id) AS user_count, count(session_id) AS session_count,
        {ratio("sum(session_duration_seconds)", "count(session_duration_seconds)")}
            AS avg_session_duration_seconds,
        {ratio("sum(event_count)", "count(event_count)")} AS avg_events_per_session,
        if(user_type = 'non_purchasers', 0, {ratio("sum(total_revenue)", "count(total_revenue)")})
            ::DECIMAL(18, 2) AS avg_revenue_per_session,
        if(user_type = 'non_purchasers', 0, sum(total_revenue))::DECIMAL(20, 2) AS total_revenue
    FROM (VALUES ('purchasers', true), ('non_purchasers', false), ('all_users', NULL))
        AS segment(user_type, flag)
    LEFT JOIN ({sessions_query}) ON flag IS NULL OR flag = has_purchase
    GROUP BY user_type"""


def funnel(events: str = "shop_events") -> str:
    """Build a query for each funnel stage's event count and summed monthly distinct users and products."""
    return f"""
    SELECT event_type, sum(events)::BIGINT AS event_count, sum(users)::BIGINT AS unique_users,
        sum(products)::BIGINT AS unique_products
    FROM (SELECT event_type, count(*) AS events, count(DISTINCT user_id) AS users,
              count(DISTINCT product_id) AS products
          FROM {events} WHERE {IS_STAGE} GROUP BY event_type, {MONTH})
    GROUP BY event_type"""


def trends(events: str = "shop_events") -> str:
    """Build a query for daily metrics per brand."""
    return f"""
    SELECT event_time::DATE AS date, brand,
        (SELECT min(brand_id) FROM stored_brands WHERE brand_name = brand) AS brand_id,
        {stage_counts()}, count(DISTINCT user_id) AS unique_users,
        sum(if(event_type = 'purchase', price, 0))::DECIMAL(20, 2) AS revenue
    FROM {events} WHERE brand IS NOT NULL GROUP BY 1, 2"""


def products_with_counters(events: str = "shop_events") -> str:
    """Build a query for the stored products with counters recomputed from the events."""
    return f"""
    SELECT product_id, p.category_id, brand_id, current_price, {stage_counts("total_")}
    FROM (SELECT DISTINCT * FROM stored_products) AS p LEFT JOIN {events} USING (product_id)
    GROUP BY 1, 2, 3, 4"""


def visits(events: str) -> str:
    """Build a query that sessionizes each user's events into visits with a 30-minute inactivity gap."""
    return f"""
    SELECT user_id, visit_no, min(event_time) AS visit_start, max(event_time) AS visit_end,
        count(*) AS event_count, count(DISTINCT user_session) AS tokens, {REVENUE} AS revenue
    FROM (SELECT *, count(*) FILTER (pause IS NULL OR pause > INTERVAL 30 MINUTE)
              OVER (PARTITION BY user_id ORDER BY event_time) AS visit_no
          FROM (SELECT *, event_time - lag(event_time)
                    OVER (PARTITION BY user_id ORDER BY event_time) AS pause FROM {events}))
    GROUP BY 1, 2"""


_STAGING_COLUMNS = (
    "event_time event_type product_id category_id category_code brand price user_id user_session"
).split()

_CSV_RECORDS = """
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
    FROM (SELECT * REPLACE (regexp_replace(line_text, '\\r$', '') AS line_text) FROM csv_lines)
    WHERE regexp_matches(line_text, '[^\\x00-\\x20]')"""


def _is_invalid_id(column: str) -> str:
    return f"""{column} IS NOT NULL AND (
        NOT regexp_full_match({column}, '[+-]?[0-9]+') OR try_cast({column} AS BIGINT) IS NULL)"""


_PARSED_TIME = "try_strptime(event_time[:19], '%Y-%m-%d %H:%M:%S')"

VALUE_REJECT_CASES = """
    WHEN length(event_type) > 20 OR length(category_code) > 500 OR length(brand) > 255 THEN 'too_long'
    WHEN NOT regexp_full_match(user_session, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
        THEN 'bad_session'"""

_FORMAT_REJECT_REASON = f"""CASE
    WHEN whole IS NOT TRUE THEN 'field_count'
    WHEN (event_time || event_type || product_id || user_id) IS NULL THEN 'missing_value'
    WHEN {_PARSED_TIME} IS NULL OR event_time LIKE '0000%' OR event_time[20:] NOT IN ('', ' UTC')
        OR strftime({_PARSED_TIME}, '%Y-%m-%d %H:%M:%S') <> event_time[:19] THEN 'bad_time'
    WHEN {_is_invalid_id("product_id")} OR {_is_invalid_id("category_id")} OR {_is_invalid_id("user_id")}
        OR price IS NOT NULL AND (try_cast(price AS DECIMAL(10, 2)) IS NULL
            OR abs(try_cast(price AS DECIMAL(18, 2))) >= 100000000
            OR NOT regexp_full_match(price, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')) THEN 'bad_number'
    {VALUE_REJECT_CASES} END"""

# CSV data lines parsed by column position as strings, with any format error and reject reason.
LINES_BY_POSITION = f"""
    SELECT *, {_FORMAT_REJECT_REASON} AS format_fault, coalesce(format_fault,
        if(event_time[:7] NOT BETWEEN '2019-10' AND '2020-04', 'out_of_range', NULL)) AS reject_reason
    FROM (SELECT file_name, line_no, len(fields) = 9 AS whole,
              {", ".join(f"fields[{i}] AS {name}" for i, name in enumerate(_STAGING_COLUMNS, 1))}
          FROM ({_CSV_RECORDS}) WHERE line_no > 1)"""

TYPED_COLUMNS = f"""
    file_name, {_PARSED_TIME} AS event_time, event_type,
    try_cast(product_id AS BIGINT) AS product_id, try_cast(category_id AS BIGINT) AS category_id,
    category_code, brand, try_cast(price AS DECIMAL(10, 2)) AS price,
    try_cast(user_id AS BIGINT) AS user_id, lower(user_session) AS user_session"""


def _field_by_header(name: str) -> str:
    field_expr = f"line.fields[list_position(header.fields, '{name}')]"
    if name in ("event_time", "event_type", "product_id", "user_id"):
        return f"{field_expr} AS {name}"
    null_pattern = (
        "#?NA|#?N/A|n/a|NULL|null|None|<NA>|#N/A N/A|-?(NaN|nan|1[.]#IND|1[.]#QNAN)"
    )
    return f"if(regexp_full_match({field_expr}, '{null_pattern}'), NULL, {field_expr}) AS {name}"


# Valid CSV data lines, parsed by header name and cast to their column types.
ROWS_BY_HEADER = f"""
    SELECT {TYPED_COLUMNS} FROM (
        SELECT *, {_FORMAT_REJECT_REASON} AS format_fault FROM (
            SELECT file_name, len(line.fields) = len(header.fields) AS whole,
                {", ".join(map(_field_by_header, _STAGING_COLUMNS))}
            FROM ({_CSV_RECORDS}) AS line JOIN ({_CSV_RECORDS}) AS header USING (file_name)
            WHERE header.line_no = 1 AND line.line_no > 1))
    WHERE format_fault IS NULL"""
