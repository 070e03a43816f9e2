"""End-to-end tests of a warehouse built from ten synthetic CSV rows, with hand-calculated expected values.

The input covers a session that crosses a month boundary, an uppercase session token, a token shared by two users,
nulls, an unknown event type, brands that differ in case, category paths of one to four levels and a duplicate row.
"""

from datetime import date

import pytest

from shoptrail.operators import audits, counters, reports, views
from shoptrail.plans.build import build_warehouse
from shoptrail.plans.reporting import verify_views
from shoptrail.sources.exports import CsvExports
from shoptrail.sources.warehouse import Warehouse
from tests.shops import CSV_HEADER

SESSION_TOKEN_PREFIX = "00000000-0000-4000-8000-00000000000"

OCTOBER_CSV = f"""{CSV_HEADER}
2019-10-31 23:50:00 UTC,view,1,9000000001,tech.phone,acme,10.00,1,{SESSION_TOKEN_PREFIX}a
2019-10-31 23:55:00 UTC,cart,1,9000000001,tech.phone,acme,10.02,1,{SESSION_TOKEN_PREFIX}a
"""

NOVEMBER_CSV = f"""{CSV_HEADER}
2019-11-01 00:00:00 UTC,view,1,9000000001,tech.phone,acme,20.00,1,{SESSION_TOKEN_PREFIX}a
2019-11-01 00:02:00 UTC,purchase,1,9000000001,tech.phone,acme,20.00,1,{SESSION_TOKEN_PREFIX}A
2019-11-01 09:00:00 UTC,view,2,9000000002,,,5.00,2,{SESSION_TOKEN_PREFIX}b
2019-11-01 09:01:00 UTC,wishlist,2,9000000002,home.kitchen.oven.gas,Acme,5.00,2,{SESSION_TOKEN_PREFIX}b
2019-11-02 10:00:00 UTC,purchase,3,,,zeta,,2,{SESSION_TOKEN_PREFIX}a
2019-11-02 11:00:00 UTC,view,4,9000000003,toys,,7.50,3,
2019-11-02 11:00:00 UTC,view,4,9000000003,toys,,7.50,3,
2019-11-03 08:00:00,purchase,1,9000000001,tech.phone,acme,20.00,3,{SESSION_TOKEN_PREFIX}c
"""


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> Warehouse:
    exports_dir = tmp_path_factory.mktemp("exports")
    (exports_dir / "2019-Oct.csv").write_text(OCTOBER_CSV)
    (exports_dir / "2019-Nov.csv").write_text(NOVEMBER_CSV)
    (exports_dir / "2019-Dec.csv").write_text(OCTOBER_CSV + "cut short\n")
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    build_warehouse(CsvExports(spark, str(exports_dir)), warehouse)
    return warehouse


def format_rows(df) -> list[str]:
    return [
        " ".join("-" if value is None else str(value) for value in row)
        for row in df.collect()
    ]


def catalog(warehouse):
    return [warehouse.read(name) for name in ("products", "brands", "categories")]


def test_file_with_one_malformed_line_is_rejected_and_reported(built):
    assert sorted(format_rows(built.read("file_report"))) == [
        "2019-Dec.csv 3 1 False",
        "2019-Nov.csv 8 0 True",
        "2019-Oct.csv 2 0 True",
    ]
    assert format_rows(built.read("quarantine")) == [
        "2019-Dec.csv cut short field_count"
    ]


def test_events_are_partitioned_by_month(built):
    counts_df = audits.partition_counts(
        built.read("events"), ["2019-10", "2019-11", "2019-12"]
    )
    assert sorted(format_rows(counts_df)) == ["2019-10 2", "2019-11 8", "2019-12 0"]
    assert format_rows(audits.dimension_counts(built.read("events"))) == ["3 3 3 4"]


def test_builds_brand_and_category_lookup_tables(built):
    assert sorted(format_rows(built.read("brands"))) == ["1 Acme", "2 acme", "3 zeta"]
    assert sorted(format_rows(built.read("categories").drop("category_code"))) == [
        "1 tech phone -",
        "2 home kitchen oven",
        "3 toys - -",
        "4 - - -",
    ]


def test_products_use_mean_price_from_first_month(built):
    assert sorted(format_rows(built.read("products"))) == [
        "1 1 2 10.01 2 1 2",
        "2 2 1 5.00 1 0 0",
        "3 4 3 - 0 0 1",
        "4 3 - 7.50 2 0 0",
    ]
    assert format_rows(counters.product_totals(built.read("products"))) == ["4 5 1 3"]


def test_cross_month_session_uses_max_monthly_duration(built):
    sessions_df = built.read("sessions")
    assert sorted(format_rows(sessions_df.drop("session_id", "session_start"))) == [
        "1 300 4 True 20.00",
        "2 0 1 True 0.00",
        "2 60 2 False 0.00",
        "3 0 1 True 20.00",
    ]
    assert sessions_df.filter("user_id = 1").first().session_id == 769318704662371776


def test_user_counters(built):
    users_df = built.read("users")
    assert sorted(format_rows(users_df.drop("first_seen", "last_seen"))) == [
        "1 1 4 1",
        "2 2 3 1",
        "3 1 3 1",
    ]
    assert format_rows(counters.user_totals(users_df)) == ["3 4 10 3 3"]


def test_funnel_report_orders_by_stage_and_sums_users_across_months(built):
    report_df = reports.funnel_report(built.read("sales_funnel"))
    assert format_rows(report_df) == ["view 1 5 4", "cart 2 1 1", "purchase 3 3 3"]


def test_top_converting_products(built):
    conversion_df = views.product_conversion(*catalog(built), min_views=1)
    assert format_rows(reports.top_converting_products(conversion_df)) == [
        "1 1 Product 1 tech/phone acme 10.01 2 1 2 100.0",
        "2 2 Product 2 home/kitchen Acme 5.0 1 0 0 0.0",
        "3 4 Product 4 toys Unknown 7.5 2 0 0 0.0",
    ]


def test_abandonment_may_be_negative(built):
    abandoned_df = views.abandoned_carts(*catalog(built), carts_above=0)
    assert format_rows(reports.top_abandoned_products(abandoned_df)) == [
        "1 1 Product 1 tech/phone acme 10.01 1 2 -1 -100.0"
    ]


def test_session_reports(built):
    segments_df = built.read("session_segments")
    assert format_rows(reports.session_report(segments_df)) == [
        "purchasers 1 100.0 2.0 3 3",
        "non_purchasers 2 60.0 2.0 1 1",
        "all_users 3 90.0 2.0 4 3",
    ]
    assert format_rows(reports.session_detail_report(segments_df)) == [
        "all_users 1 3 4 90.00 1.50 2.00 10.00 40.00",
        "non_purchasers 2 1 1 60.00 1.00 2.00 0.00 0.00",
        "purchasers 3 3 3 100.00 1.67 2.00 13.33 40.00",
    ]


def test_daily_revenue_is_null_when_all_purchase_prices_are_null(built):
    assert format_rows(reports.top_brands(built.read("brand_daily_trends"))) == [
        "1 acme 2 40.00",
        "2 zeta 1 -",
        "3 Acme 0 0.00",
    ]


def test_brand_trend_matches_case_insensitively_within_inclusive_date_range(built):
    start, end = date(2019, 11, 1), date(2019, 11, 3)
    trend_df = reports.brand_trend(built.read("brand_daily_trends"), "ACME", start, end)
    assert format_rows(trend_df) == [
        "2019-11-01 Acme 0 0 0 0.0 1",
        "2019-11-01 acme 1 0 1 20.0 1",
        "2019-11-03 acme 0 0 1 20.0 1",
    ]
    assert format_rows(reports.brand_trend_summary(trend_df, "ACME")) == [
        "ACME 3 2019-11-01 2019-11-03"
    ]


def test_unknown_brand_returns_no_rows(built):
    trend_df = reports.brand_trend(built.read("brand_daily_trends"), "nobody")
    assert format_rows(reports.brand_trend_summary(trend_df, "nobody")) == [
        "nobody 0 - -"
    ]


def test_views_reconcile_with_events(built):
    assert verify_views(built).first().consistent


def test_reconciliation_detects_stale_view(built):
    stale_trends_df = built.read("brand_daily_trends", ["2019-10"])
    current_tables = map(built.read, ("events", "sales_funnel", "session_segments"))
    assert (
        not audits.reconcile_views(*current_tables, stale_trends_df).first().consistent
    )
