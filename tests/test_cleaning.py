"""Test the cleaning rules and standard reports against hand-computed results."""

from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import (
    assert_same_table,
    make_clean_df,
    make_raw_df,
    collect_sorted_tuples,
    collect_tuples,
)
from tillroll.analytics import sales, trends
from tillroll.operators.cleaning import clean_orders, get_rejected_orders
from tillroll.operators.pricing import price_orders
from tillroll.quality.acceptance import check_orders
from tillroll.schema import AMOUNT_COLUMNS, CLEAN_COLUMNS, NUMBER_COLUMNS
from tillroll.sources.tables import read_raw_feed

COLUMNS = ("OrderID", "OrderDate", "CustomerRegion", "Quantity", "NetSales", "Profit")
EDGE_CASES = [
    (1, "2025-01-15", "Europe", 2, 200, 80),
    (1, "2025-01-16", "Europe", 9, 900, 360),
    (2, "2025-01-20", "Europe", 0, 0, 0),
    (2, "2025-01-21", "Europe", 1, 100, 40),
    (3, "2025-01-31", "Asia", 1, 100, 40),
    (4, "2025-02-01", "Asia", 1, 0, -60),
    (5, "2025-02-10", "Asia", 1, 0, 0),
    (6, "2025-02-11", "Europe", 1, -10, -70),
    (7, "2025-02-12", "Europe", None, 100, 40),
    (8, "2025-02-13", "Europe", 1, float("nan"), 40),
    (9, "2025-04-01", "Europe", 1, 32, 1),
    (10, "2025-02-30", "", 1, 50, None),
    (None, "2025-04-02", "Europe", 1, 10, 15),
    (None, "2025-04-03", "Europe", 1, 20, 5),
]


@pytest.fixture(scope="module")
def raw(spark):
    return make_raw_df(spark, *(dict(zip(COLUMNS, case)) for case in EDGE_CASES))


@pytest.fixture(scope="module")
def clean(raw):
    return clean_orders(raw)


def test_keeps_valid_first_occurrences_and_computes_margin(clean):
    assert collect_sorted_tuples(
        clean.select("RowSeq", "YearMonth", "ProfitMarginPct")
    ) == [
        (1, "2025-01", 40.0),
        (5, "2025-01", 40.0),
        (6, "2025-02", 0.0),
        (7, "2025-02", None),
        (11, "2025-04", 3.12),
        (12, None, None),
        (13, "2025-04", 150.0),
    ]


def test_rejects_duplicate_and_invalid_rows_with_reason(raw):
    assert collect_sorted_tuples(
        get_rejected_orders(raw).select("RowSeq", "FirstRowSeq", "Reason")
    ) == [
        (2, 1, "duplicate"),
        (3, 3, "nonpositive_quantity"),
        (4, 3, "duplicate"),
        (8, 8, "negative_net_sales"),
        (9, 9, "missing_quantity"),
        (10, 10, "missing_net_sales"),
        (14, 13, "duplicate"),
    ]


def test_regional_sales_sorts_by_revenue_descending(clean):
    assert collect_tuples(sales.regional_sales(clean)) == [
        ("Europe", 2, 4, 242.0, 96.0, 64.37),
        ("Asia", 3, 3, 100.0, -20.0, 20.0),
        (None, 1, 1, 50.0, None, None),
    ]


def test_monthly_trend_sorts_by_month_with_nulls_last(clean):
    assert collect_tuples(sales.monthly_trend(clean)) == [
        ("2025-01", 2, 3, 300.0, 120.0, 40.0),
        ("2025-02", 2, 2, 0.0, -60.0, 0.0),
        ("2025-04", 1, 2, 42.0, 16.0, 76.56),
        (None, 1, 1, 50.0, None, None),
    ]


def test_monthly_growth_requires_previous_calendar_month(clean):
    assert collect_tuples(trends.monthly_growth(clean)) == [
        ("2025-01", 300.0, None, None),
        ("2025-02", 0.0, 300.0, -100.0),
        ("2025-04", 42.0, None, None),
    ]


def test_revenue_ties_sort_by_code_point_with_nulls_last(spark):
    categories = [None, "𝒵", "ｚ", "a", "B"]
    orders = make_clean_df(
        spark, *({"ProductCategory": category} for category in categories)
    )
    assert [
        row[0] for row in collect_tuples(sales.category_profitability(orders))
    ] == categories[::-1]


def test_payment_shipping_limit_applies_across_all_methods(spark):
    pairs = [
        (None, "Shipped"),
        ("Wire", None),
        ("Card", "Delivered"),
        *[("Card", "Shipped")] * 2,
    ]
    orders = make_clean_df(
        spark, *({"PaymentMethod": m, "ShippingStatus": s} for m, s in pairs)
    )
    assert collect_tuples(sales.payment_shipping_head(orders, lines=3)) == [
        ("Card", "Shipped", 2, 200.0),
        ("Card", "Delivered", 1, 100.0),
        ("Wire", "Unknown", 1, 100.0),
    ]


def test_acceptance_rules_count_violations(clean):
    check_results = check_orders(clean.drop("CustomerID"), rows_written=9)
    assert {
        row.Rule: row.Violations for row in check_results.filter("not Passed").collect()
    } == {
        "required_columns": 1,
        "margin_at_most_100": 3,
        "read_back_count": 2,
    }


def test_recomputes_date_parts_and_fills_defaults_without_changing_amounts(spark):
    overrides = {"Year": 1999, "Month": "7", "DiscountPct": None, "DiscountAmount": 9.0}
    order = make_clean_df(spark, overrides | {"ShippingStatus": ""}).first()
    assert (order.Year, order.Month, order.ShippingStatus) == (2025, "01", "Unknown")
    assert (order.DiscountPct, order.DiscountAmount) == (0.0, 9.0)


def test_extra_columns_pass_through(raw):
    clean = clean_orders(raw.withColumn("gift.note", F.lit("")))
    assert clean.columns == [*CLEAN_COLUMNS, "RowSeq", "ReceivedAt", "gift.note"]
    assert clean.first()["gift.note"] == ""


def test_parses_numeric_columns_from_strings(raw, clean):
    string_df = raw.withColumns(
        {name: F.col(name).cast("string") for name in NUMBER_COLUMNS}
    )
    assert_same_table(clean_orders(string_df), clean)


def test_strict_cleaning_fails_even_if_column_is_unused(raw, spark):
    with pytest.raises(SparkRuntimeException, match="Unreadable OrderDate: 2025-02-30"):
        clean_orders(raw, strict=True).count()
    with pytest.raises(SparkRuntimeException, match="Unreadable COGS: two"):
        clean_orders(
            make_raw_df(spark, {}).withColumn("COGS", F.lit("two")), strict=True
        ).count()


def test_strict_cleaning_accepts_missing_dates(spark):
    missing_dates_df = make_raw_df(spark, {"OrderDate": None}, {"OrderDate": ""})
    assert clean_orders(missing_dates_df, strict=True).count() == 2


def test_supports_custom_date_format(spark):
    orders = clean_orders(
        make_raw_df(spark, {"OrderDate": "31/01/2025"}), date_format="dd/MM/yyyy"
    )
    assert orders.first().OrderDate == datetime(2025, 1, 31)


def test_cleaning_is_idempotent_and_independent_of_partitioning(spark, awkward_dir):
    feed = read_raw_feed(spark, awkward_dir)
    assert_same_table(
        clean_orders(clean_orders(feed.repartition(7))), clean_orders(feed)
    )


def test_pricing_rounds_to_cents_at_each_step(spark):
    orders = make_raw_df(
        spark,
        {"UnitPrice": 10.1, "Quantity": 1, "DiscountPct": 0.05},
        {"UnitPrice": 10.1, "Quantity": -1, "DiscountPct": 0.05},
        {"UnitPrice": 4.99, "Quantity": 3, "DiscountPct": float("nan")},
        {"UnitPrice": None},
    )
    assert collect_tuples(price_orders(orders).select(*AMOUNT_COLUMNS)) == [
        (10.1, 0.51, 9.59, 6.06, 3.53),
        (-10.1, -0.51, -9.59, -6.06, -3.53),
        (14.97, 0.0, 14.97, 8.98, 5.99),
        (None,) * 5,
    ]
