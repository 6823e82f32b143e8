"""Test queries on small synthetic datasets against hand-calculated results.

Unless a test overrides them, orders use the defaults: two lamps at $50 for CUST-1 in the North on
15 January 2025, with $100 of revenue and $40 of profit. Order IDs start at 1.
"""

from datetime import date, datetime

import pytest

from tests.support import (
    DEFAULT_ORDER,
    make_raw_rows,
    collect_sorted_tuples,
    write_data_dir,
)
from tillroll.named_queries import get_named_queries

QUERIES = get_named_queries()
NAN = float("nan")


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, *orders, **tables):
        data_dir = write_data_dir(tmp_path, raw_orders=make_raw_rows(*orders), **tables)
        return collect_sorted_tuples(QUERIES[name](spark, data_dir))

    return run_query


def rows(columns, *values):
    """Build a dict from each tuple of values, keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def january_datetime(day, *time):
    return datetime(2025, 1, day, *time)


def make_shipping_updates(*updates):
    """Build shipping updates received on 31 January from (order ID, status, timestamp) tuples."""
    update_rows = rows("OrderID ShippingStatus StatusAt", *updates)
    return [
        row | {"UpdateID": n, "ReceivedAt": january_datetime(31)}
        for n, row in enumerate(update_rows)
    ]


def make_correction(change_id, day, **overrides):
    change_metadata = {
        "ChangeID": change_id,
        "ChangedAt": january_datetime(day),
        "IsDeleted": False,
    }
    return DEFAULT_ORDER | change_metadata | overrides


def lines(**files):
    return [
        {"FileName": file_name, "LineNo": line_number, "LineText": text}
        for file_name, content in files.items()
        for line_number, text in enumerate(content, 1)
    ]


def test_return_rates(run):
    orders = rows(
        "ShippingStatus NetSales ProductCategory",
        ("Shipped", 10.0, "A"),
        ("Delivered", 20.0, "A"),
        ("Shipped", 30.0, "A"),
        ("Shipped", 40.0, "A"),
        ("Delivered", 5.0, None),
    )
    tied_updates = [
        (1, "Delivered", january_datetime(20)),
        (1, "Returned", january_datetime(20)),
    ]
    updates = make_shipping_updates(
        *tied_updates, (3, "Delivered", january_datetime(21)), (4, "Returned", None)
    )
    assert run("return_rates", *orders, shipping_updates=updates) == [
        ("A", 3, 1, 33.33, 10.0, 50.0),
        (None, 1, 0, 0.0, 0.0, 5.0),
    ]


def test_product_price_history(run):
    orders = rows(
        "OrderDate UnitPrice",
        *[("2025-01-01", 8.0), ("2025-01-31", 9.0), ("2025-03-01", 8.0)],
        *[("2025-04-01", 10.0), ("2025-04-02", 10.0), ("2025-04-03", 1.0)],
        *[("2025-05-01", 8.0), ("2025-06-01", None), (None, 99.0)],
    )
    assert run("product_price_history", *orders) == [
        ("Lamp", "2025-01", "2025-03", 8.0, 2, None),
        ("Lamp", "2025-04", "2025-04", 10.0, 2, 25.0),
        ("Lamp", "2025-05", "2025-05", 8.0, 1, -20.0),
    ]


def test_status_message_audit(run):
    updates = make_shipping_updates(
        *[(1, "Shipped", january_datetime(15)), (1, "Shipped", january_datetime(31))],
        *[
            (1, "Shipped", january_datetime(14, 23, 59, 59)),
            (1, "Shipped", january_datetime(31, 0, 0, 1)),
        ],
        *[(9, "Shipped", january_datetime(20)), (9, "shipped", january_datetime(20))],
        *[(None, "lost", january_datetime(20)), (1, "", january_datetime(20))],
    )
    duplicate_update = updates[0] | {"ReceivedAt": datetime(2025, 3, 1)}
    assert run(
        "status_message_audit", {}, shipping_updates=[*updates, duplicate_update]
    ) == [
        ("2025-01", "after_receipt", 1, 0),
        ("2025-01", "before_order", 1, 0),
        ("2025-01", "incomplete", 2, 0),
        ("2025-01", "sound", 2, 1),
        ("2025-01", "unknown_order", 1, 0),
        ("2025-01", "unknown_status", 1, 0),
    ]


def test_correction_impact(run):
    corrections = [
        make_correction(1, 20, OrderID=1, IsDeleted=True),
        make_correction(2, 20, OrderID=2, NetSales=1.0),
        make_correction(3, 20, OrderID=2, NetSales=130.0),
        make_correction(4, 20, OrderID=3, OrderDate=None, NetSales=90.0),
        make_correction(5, 20, OrderID=9, NetSales=7.0),
        make_correction(6, 20, OrderID=8, IsDeleted=True),
        make_correction(7, 20, OrderID=None),
    ]
    assert run("correction_impact", {}, {}, {}, {}, order_corrections=corrections) == [
        ("2025-01", 400.0, -100.0, 30.0, -100.0, 7.0, 237.0),
        (None, 0.0, 0.0, 0.0, 90.0, 0.0, 90.0),
    ]


def test_sales_totals_and_kpi_summary(run):
    orders = [
        {},
        {"OrderID": None, "OrderDate": None, "NetSales": 0.01, "Profit": None},
    ]
    dropped_orders = [{"OrderID": 1}, {"OrderID": None}, {"NetSales": -0.01}]
    assert run("sales_totals", *orders, *dropped_orders) == [(2, 100.01)]
    assert run("kpi_summary", *orders, *dropped_orders) == [
        (1, 4, 100.01, 40.0, 50.01, 40.0)
    ]
    assert run("kpi_summary") == [(0, None, None, None, None, None)]


def test_category_contribution(run):
    orders = rows(
        "ProductCategory NetSales", ("A", 1.0), ("a", 0.0), ("", 300.0), (None, 499.0)
    )
    expected = [("A", 1.0, 0.13), ("a", 0.0, 0.0), (None, 799.0, 99.88)]
    assert run("category_contribution", *orders) == expected
    assert run("category_contribution", orders[1]) == [("a", 0.0, None)]


def test_top_products_per_region(run):
    orders = [
        {"ProductName": name} for name in ("e", "d", "c", "b", "Z", "f", "f", None)
    ]
    assert run(
        "top_products_per_region", *orders, {"CustomerRegion": None, "Profit": None}
    ) == [
        ("North", 1, "f", 2, 4, 200.0, 80.0),
        *(
            ("North", rank, name, 1, 2, 100.0, 40.0)
            for rank, name in enumerate("Zbcd", 2)
        ),
        (None, 1, "Lamp", 1, 2, 100.0, None),
    ]


def test_product_abc_classes(run):
    product_sales = [("b", 40.0), ("a", 40.0), ("c", 15.0), ("d", 5.0), (None, 900.0)]
    assert run(
        "product_abc_classes", *rows("ProductName NetSales", *product_sales)
    ) == [
        ("a", 1, 40.0, 40.0, "A"),
        ("b", 2, 40.0, 80.0, "A"),
        ("c", 3, 15.0, 95.0, "B"),
        ("d", 4, 5.0, 100.0, "C"),
    ]


def test_discount_profitability(run):
    orders = rows(
        "DiscountPct DiscountAmount Profit",
        *[(None, 0.0, -0.01), (0.00004, 1.0, 0.0), (0.00015, None, None)],
    )
    assert run("discount_profitability", *orders) == [
        ("Lighting", 0, 2, 1, 4, 1.0, 200.0, -0.01, -0.01),
        ("Lighting", 2, 1, 0, 2, None, 100.0, None, None),
    ]


def test_discount_response_fit(run):
    orders = rows(
        "ProductCategory DiscountPct Quantity",
        *[("A", 0.0, 1), ("A", None, 3), ("A", 0.5, 3), ("A", 0.5, 5), ("A", 1.0, 99)],
        *[("flat", 0.1, 2), ("flat", 0.2, 2), (None, 0.1, 1), (None, 0.1, 7)],
    )
    assert run("discount_response_fit", *orders) == [
        ("A", 4, 2.0, 4.0, 0.5),
        ("flat", 2, 2.0, 0.0, None),
        (None, 2, None, None, None),
    ]


def test_daily_order_velocity(run):
    sales = [("2025-01-01 23:59:59", 1.0), ("2025-01-29", 10.0), (None, 99.0)]
    daily_rows = run("daily_order_velocity", *rows("OrderDate NetSales", *sales))
    assert [row[1] for row in daily_rows] == [
        date(2025, 1, day) for day in range(1, 30)
    ]
    assert [daily_rows[day - 1][2:] for day in (1, 7, 8, 28, 29)] == [
        (1, 1.0, 1, 1.0, 1, 1.0),
        (0, 0.0, 1, 1.0, 1, 1.0),
        (0, 0.0, 0, 0.0, 1, 1.0),
        (0, 0.0, 0, 0.0, 1, 1.0),
        (1, 10.0, 1, 10.0, 1, 10.0),
    ]


def test_region_year_over_year(run):
    revenue_by_month = {
        "2024-01": 30.0,
        "2024-03": 0.0,
        "2025-01": 20.0,
        "2025-02": 5.0,
        "2025-03": 1.0,
    }
    orders = [
        (None, f"{month}-01", revenue) for month, revenue in revenue_by_month.items()
    ]
    assert run(
        "region_year_over_year", *rows("CustomerRegion OrderDate NetSales", *orders)
    ) == [
        (None, "2024-01", 30.0, None, None, 30.0),
        (None, "2024-03", 0.0, None, None, 30.0),
        (None, "2025-01", 20.0, 30.0, -33.33, 20.0),
        (None, "2025-02", 5.0, None, None, 25.0),
        (None, "2025-03", 1.0, 0.0, None, 26.0),
    ]


def test_price_volume_bridge(run):
    orders = rows(
        "ProductName OrderDate Quantity NetSales",
        *[(None, "2024-12-31", 3, 10.0), (None, "2025-01-01", 4, 20.0)],
        *[("old", "2024-06-01", 1, 7.0), ("new", "2025-06-01", 1, 9.0)],
        ("new", "2027-01-01", 1, 1.0),
    )
    expected = ("Lighting", 2025, 17.0, 29.0, 3.333333, 6.666667, 9.0, 7.0)
    assert run("price_volume_bridge", *orders) == [expected]


def test_customer_rfm_scores(run):
    orders = rows(
        "CustomerID OrderDate NetSales",
        *[
            ("a", "2025-01-01", 1.0),
            ("a", "2025-01-10", 4.0),
            ("b", "2025-01-10 09:00:00", 5.0),
        ],
        *[("c", "2025-01-03", 9.0), ("c", None, 9.0), (None, "2025-02-01", 9.0)],
    )
    jan_1, jan_3, jan_10 = (date(2025, 1, day) for day in (1, 3, 10))
    assert run("customer_rfm_scores", *orders) == [
        ("a", jan_1, jan_10, 0, 2, 5.0, 2, 4, 1),
        ("b", jan_10, jan_10, 0, 1, 5.0, 2, 1, 1),
        ("c", jan_3, jan_3, 7, 1, 9.0, 1, 1, 4),
    ]


def test_customer_order_sequence(run):
    orders = [
        (None, "2025-01-02"),
        (7, "2025-01-02"),
        (8, "2025-01-01 23:00:00"),
        (9, None),
    ]
    assert run("customer_order_sequence", *rows("OrderID OrderDate", *orders)) == [
        (7, "CUST-1", january_datetime(2), 2, 1, 200.0),
        (8, "CUST-1", january_datetime(1, 23), 1, None, 100.0),
        (None, "CUST-1", january_datetime(2), 3, 0, 300.0),
    ]


def test_customer_cohort_retention(run):
    first_orders = [(customer, "2024-12-31") for customer in ("a", "b", "c", None)]
    repeat_orders = [
        ("a", "2025-01-01"),
        ("a", "2025-01-31"),
        ("b", "2025-01-05"),
        ("c", "2025-03-01"),
    ]
    assert run(
        "customer_cohort_retention",
        *rows("CustomerID OrderDate", *first_orders, *repeat_orders),
    ) == [
        ("2024-12", 0, 3, 3, 100.0, 300.0),
        ("2024-12", 1, 3, 2, 66.67, 300.0),
        ("2024-12", 3, 3, 1, 33.33, 100.0),
    ]


def test_customer_revenue_deciles(run):
    customer_sales = [("a", 30.0), ("a", 30.0), ("b", 20.0), ("c", 20.0), (None, 900.0)]
    assert run(
        "customer_revenue_deciles", *rows("CustomerID NetSales", *customer_sales)
    ) == [
        (1, 1, 60.0, 60.0, 60.0),
        (4, 1, 20.0, 20.0, 80.0),
        (7, 1, 20.0, 20.0, 100.0),
    ]


def test_open_order_ageing(run):
    days = ["04-02", "03-26 23:00:00", "03-25", "03-03", "03-02", "01-02", "01-01"]
    orders = [*({"OrderDate": f"2025-{day}"} for day in days), {"OrderDate": None}]
    updates = make_shipping_updates(
        (1, "Delivered", january_datetime(1)), (8, "Processing", january_datetime(1))
    )
    assert run("open_order_ageing", *orders, shipping_updates=updates) == [
        ("North", "Processing", "undated", 1, 100.0, None),
        ("North", "Shipped", "0-7", 1, 100.0, 7),
        ("North", "Shipped", "31-90", 2, 200.0, 90),
        ("North", "Shipped", "8-30", 2, 200.0, 30),
        ("North", "Shipped", "91+", 1, 100.0, 91),
    ]


def test_delivery_lead_times(run):
    delivery_scans = [
        (1, 14),
        (1, 15),
        (1, 30),
        (2, 17),
        (2, 17),
        (3, 21),
        (4, 14),
        (None, 16),
    ]
    updates = make_shipping_updates(
        *(
            (order_id, "Delivered", january_datetime(day))
            for order_id, day in delivery_scans
        )
    )
    actual = run(
        "delivery_lead_times",
        {},
        {},
        {},
        {},
        {"OrderID": None},
        shipping_updates=updates,
    )
    assert actual == [("North", "2025-01", 3, 2.67, 2, 6)]


def test_order_version_history(run):
    corrections = [
        make_correction(5, 20, NetSales=NAN, CustomerRegion=""),
        *[make_correction(4, 20, Quantity=0)] * 2,
        make_correction(1, 25, OrderID=2, IsDeleted=True),
    ]
    assert run(
        "order_version_history", {}, {"Quantity": 0}, order_corrections=corrections
    ) == [
        (1, 1, None, None, january_datetime(20), False, False, "North", 2, 100.0),
        (
            1,
            2,
            4,
            january_datetime(20),
            january_datetime(20),
            False,
            False,
            "North",
            0,
            100.0,
        ),
        (1, 3, 5, january_datetime(20), None, False, True, None, 2, None),
        (2, 1, 1, january_datetime(25), None, True, True, "North", 2, 100.0),
    ]


def test_column_profile(run):
    values = [
        (0.0, "é😀", None),
        (-0.0, "É😀", None),
        (NAN, "", None),
        (-2.5, None, None),
    ]
    actual = run("column_profile", *rows("Profit ProductName COGS", *values))
    assert len(actual) == 18
    assert [row for row in actual if row[0] in ("COGS", "ProductName", "Profit")] == [
        ("COGS", 4, 4, 0, None, None, None),
        ("ProductName", 4, 2, 2, None, None, 2),
        ("Profit", 4, 1, 2, -2.5, 0.0, None),
    ]


def test_label_variants(run):
    regions = [
        "Far  West ",
        "far west",
        "far west",
        "Café",
        "Cafe\u0301",
        "Cafe",
        "",
        None,
    ]
    assert run(
        "label_variants", *({"CustomerRegion": region} for region in regions)
    ) == [
        ("CustomerRegion", "Cafe\u0301", 1, "Cafe\u0301"),
        ("CustomerRegion", "Café", 1, "Cafe\u0301"),
        ("CustomerRegion", "Far  West ", 1, "far west"),
        ("CustomerRegion", "far west", 2, "far west"),
    ]


def test_duplicate_order_conflicts(run):
    orders = rows(
        "OrderID Quantity Profit",
        *[(1, 2, NAN), (1, 2, None), (2, 0, None), (2, 2, 1.0), (2, 2, 1.0)],
        *[(3, 2, 1.0), (3, 0, 1.0), (4, 2, 1.0), (None, 1, 1.0), (None, 2, 1.0)],
    )
    assert run("duplicate_order_conflicts", *orders) == [
        (1, 2, 1, "", False),
        (2, 3, 2, "Quantity,Profit", True),
        (3, 2, 2, "Quantity", False),
    ]


def test_suspected_double_orders(run):
    duplicates = [{"OrderID": 9}, {"OrderDate": "2025-01-15 23:59:59"}, {"Profit": 1.0}]
    non_duplicates = [
        {"OrderDate": "2025-01-16"},
        {"NetSales": 100.01},
        {"OrderID": None},
    ]
    assert run(
        "suspected_double_orders",
        *duplicates,
        *non_duplicates,
        *[{"CustomerID": None}] * 2,
    ) == [(order_id, 2, 3, "CUST-1", date(2025, 1, 15), 100.0) for order_id in (3, 9)]


def test_amount_reconciliation(run):
    half_cent_order = {
        "DiscountPct": 0.00015,
        "DiscountAmount": 0.01,
        "NetSales": 99.99,
        "Profit": None,
    }
    orders = [
        {},
        half_cent_order,
        {"UnitPrice": 49.99},
        {"UnitPrice": None, "COGS": 1.0},
    ]
    assert run("amount_reconciliation", *orders) == [
        (2, "DiscountAmount", 0.01, 0.02, -0.01),
        (3, "COGS", 60.0, 59.99, 0.01),
        (3, "GrossSales", 100.0, 99.98, 0.02),
        (4, "Profit", 40.0, 99.0, -59.0),
    ]


def test_list_price_check(run):
    products = [("Lamp", "Lighting", 50.0), ("Rug", "Floors", 9.0)]
    catalog = rows("ProductName ProductCategory UnitPrice", *products)
    orders = [{}, {"UnitPrice": 49.99}, {"UnitPrice": 51.0, "ProductCategory": None}]
    orders += [
        {"UnitPrice": None, "ProductCategory": "lighting"},
        {"ProductName": "lamp"},
    ]
    assert run(
        "list_price_check", *orders, {"ProductName": None}, product_catalog=catalog
    ) == [
        ("Lamp", "listed", 50.0, 4, 1, 1, 2, 1.98),
        ("Rug", "unsold", 9.0, 0, 0, 0, 0, 0.0),
        ("lamp", "unlisted", None, 1, None, None, None, None),
    ]


def test_order_id_gaps(run):
    orders = [{"OrderID": order_id} for order_id in (5, 1, 2, 2, None, 2**40)]
    actual = run("order_id_gaps", *orders, {"OrderID": 4, "Quantity": 0})
    assert actual == [(3, 3, 1), (6, 2**40 - 1, 2**40 - 6)]


def test_arrival_delay_report(run):
    arrivals = [
        (1, january_datetime(14, 23)),
        (2, january_datetime(16)),
        (3, january_datetime(16, 23)),
        (3, january_datetime(30)),
    ]
    undated_order = {"OrderDate": None}
    assert run(
        "arrival_delay_report", *rows("OrderID ReceivedAt", *arrivals), undated_order
    ) == [
        ("North", -1, 1, 100.0, 33.33),
        ("North", 1, 2, 200.0, 100.0),
    ]


def test_month_close_restatement(run):
    orders = rows(
        "OrderID OrderDate ReceivedAt NetSales",
        (1, "2024-12-31", january_datetime(3, 23, 59, 59), 1.0),
        (2, "2024-12-01", january_datetime(4), 2.0),
        (2, "2024-12-01", january_datetime(1), 2.0),
        (3, "2025-01-01", january_datetime(4), 4.0),
        (4, None, january_datetime(4), 8.0),
    )
    assert run("month_close_restatement", *orders) == [
        ("2024-12", 1, 1.0, 1, 2.0, 3.0),
        ("2025-01", 1, 4.0, 0, 0.0, 4.0),
    ]


def test_rounding_drift_report(run):
    # Each of these orders has 9.5 cents of revenue and 3.5 of profit, but is booked at 9 and 3.
    half_cent_orders = [
        (order_id, "2025-01-15", 0.1, 1, 0.05) for order_id in (1, 1, 2, 3)
    ]
    other_orders = [
        (4, "soon", 1.0, 1, NAN),
        (5, None, 1.0, 0, 0.0),
        (6, None, 1.0, 1, 1.5),
    ]
    unpriced = rows(
        "OrderID OrderDate UnitPrice Quantity DiscountPct",
        *half_cent_orders,
        *other_orders,
    )
    assert run("rounding_drift_report", unpriced_orders=unpriced) == [
        ("2025-01", 3, 0.29, 0.11, 0.27, 0.09, -0.02, -0.02),
        (None, 1, 1.0, 0.4, 1.0, 0.4, 0.0, 0.0),
    ]
