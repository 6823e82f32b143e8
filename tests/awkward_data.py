"""Generators for a small dataset covering edge cases and data quality issues.

All data, including the corrupted text, is synthetic.
"""

import csv
import io
import random
from datetime import datetime, timedelta

from tillroll.schema import ORDER_COLUMNS

NAN = float("nan")
FIRST_ID = 5_000_000_000
SKEWED_ORDER_ID = FIRST_ID + 7

REGIONS = [
    "Coral-Rim",
    "Ports/Free Zone",
    "North",
    "north",
    "North ",
    "007",
    "a%2Fb+c=d: 'é'",
]
CATEGORIES = ["Café", "Café", "CAFÉ ", "Tools, Hand", "Seating", "𝒵", "ｚ"]
PRODUCTS = [
    *(f"Lamp {i}" for i in range(12)),
    'Screen 27"',
    '"Quoted", twice',
    "back\\slash\\",
    " lamp  1 ",
    "NA",
    "青 " + "long " * 400,
]
STATUSES = ["Processing", "Shipped", "Shipped", "Delivered", "shipped"]

# Dirty and boundary values that randomly replace valid ones.
DIRTY_VALUES = {
    "OrderID": [None, -5, 0, 2**53, 2**53 + 1, 2**62],
    "OrderDate": [
        *(
            None,
            "",
            "2025-02-30",
            "0000-01-01",
            "31/01/2025",
            "2025-1-5",
            " 2025-01-05",
        ),
        *(
            "2025-01-05 24:00:00",
            "2025-01-05T10:00",
            "2025-01-05\n",
            "2025-01-05T10:00:00Z",
        ),
        *("2024-02-29", "2024-03-10 02:30:00", "2025-12-31T23:59:59", "2023-01-04"),
    ],
    "Year": [None, 1999],
    "Month": [None, "", "1"],
    "CustomerID": [None, "", "cust-1"],
    "CustomerRegion": [None, ""],
    "ProductCategory": [None, ""],
    "ProductName": [None, "", "two\nlines", "Delisted"],
    "UnitPrice": [None, NAN, 0.0, 0.01],
    "Quantity": [None, 0, -3, 40_000],
    "DiscountPct": [None, NAN, -0.0, 1.0, 15.0, 0.125, 0.00005, 1 / 3, 0.1 + 0.2],
    "GrossSales": [None, 0.0, 100.1],
    "DiscountAmount": [None, -2.5],
    "NetSales": [None, NAN, 0.0, -0.0, -0.01, 0.01, 9_876_543.21],
    "COGS": [None, 1.0],
    "Profit": [None, NAN, 0.0, -60.0],
    "PaymentMethod": [None, ""],
    "ShippingStatus": [None, ""],
}
CSV_NUMBERS = [
    "2.0",
    "2.5",
    "$12.5",
    "5e-2",
    "two",
    " 3 ",
    "+4",
    "1e1",
    "1,000",
    "inf",
    "1e999",
]
CSV_NUMBERS += ["N/A", "nan", "NULL", " ", ".", "5.", ".5", "0x10", "1d", "-"]


def _generate_order(rng: random.Random, index: int, num_orders: int) -> dict:
    ordered_at = datetime(2024, 1, 1) + timedelta(days=730 * index / num_orders)
    price = rng.choice([4.99, 10.1, 25.0, 120.5])
    quantity = rng.randint(1, 4)
    discount = rng.choice([0.0, 0.05, 0.15])
    gross = round(price * quantity, 2)
    net = round(gross * (1 - discount), 2)
    cost = round(gross * 0.6, 2)
    order = {
        "OrderID": FIRST_ID + index + index // 150 * 20_000_000 + index // 40,
        "OrderDate": ordered_at.strftime(
            rng.choice(["%Y-%m-%d", "%Y-%m-%d", "%Y-%m-%dT%H:%M:%S"])
        ),
        "Year": ordered_at.year,
        "Month": f"{ordered_at.month:02}",
        "CustomerID": f"CUST-{rng.choice([0, rng.randint(1, 60), rng.randint(1, 60)])}",
        "CustomerRegion": rng.choice(REGIONS),
        "ProductCategory": rng.choice(CATEGORIES),
        "ProductName": rng.choice(PRODUCTS),
        "UnitPrice": price,
        "Quantity": quantity,
        "DiscountPct": discount,
        "GrossSales": gross,
        "DiscountAmount": round(gross - net, 2),
        "NetSales": net,
        "COGS": cost,
        "Profit": round(net - cost, 2),
        "PaymentMethod": rng.choice(["Card", "card", "Wire"]),
        "ShippingStatus": rng.choice(STATUSES),
        "ReceivedAt": ordered_at + timedelta(days=rng.choice([-1, 0, 0, 1, 3, 8, 45])),
    }
    return _inject_dirty_values(rng, order)


def _inject_dirty_values(rng: random.Random, order: dict) -> dict:
    return order | {
        column: rng.choice(values)
        for column, values in DIRTY_VALUES.items()
        if rng.random() < 0.07
    }


def _generate_order_feed(rng: random.Random, num_orders: int) -> list[dict]:
    """Generate orders with resends, duplicate submissions and a hot key on a third of the rows."""
    rows = [_generate_order(rng, i, num_orders) for i in range(num_orders)]
    rows += [
        _inject_dirty_values(rng, row) for row in rng.sample(rows, num_orders // 4)
    ]
    rows += [
        row | {"OrderID": FIRST_ID - n}
        for n, row in enumerate(rng.choices(rows[:20], k=30))
    ]
    rows += [rows[7] | {"OrderID": SKEWED_ORDER_ID}] * (len(rows) // 2)
    rng.shuffle(rows)
    return [
        row
        | {
            "RowSeq": 3 * n,
            "ReceivedAt": row["ReceivedAt"] + timedelta(days=n % 5 // 4 * 200),
        }
        for n, row in enumerate(rows)
    ]


def _generate_corrections(rng: random.Random, feed: list[dict]) -> list[dict]:
    changes = []
    for change_id in range(240):
        order_id = rng.choice([*(row["OrderID"] for row in feed[:150]), None, 42, 43])
        is_deleted = rng.random() < 0.2
        changes.append(
            ({} if is_deleted else _generate_order(rng, change_id, 240))
            | {
                "OrderID": order_id,
                "ChangeID": change_id,
                "ChangedAt": datetime(2026, 1, rng.randint(1, 3)),
                "ReceivedAt": datetime(2026, 1, rng.randint(1, 20)),
                "IsDeleted": is_deleted,
            }
        )
    return changes + rng.choices(changes, k=60)


def _generate_shipping_updates(rng: random.Random, feed: list[dict]) -> list[dict]:
    updates = []
    for update_id, order in enumerate(rng.choices(feed, k=900)):
        try:
            ordered_at = datetime.fromisoformat(order["OrderDate"]).replace(tzinfo=None)
        except (TypeError, ValueError):
            ordered_at = datetime(2025, 1, 1)
        delay = timedelta(
            days=rng.choice([0, 0, 2, 5, 14, 14, 30]), seconds=rng.choice([-1, 0, 1])
        )
        updates.append(
            {
                "UpdateID": update_id,
                "OrderID": rng.choice([order["OrderID"]] * 12 + [None, 99]),
                "ShippingStatus": rng.choice(
                    ["Delivered"] * 6 + [*STATUSES, "Returned", "", None]
                ),
                "StatusAt": None if rng.random() < 0.05 else ordered_at + delay,
                "ReceivedAt": datetime(2025, 1, 1)
                + timedelta(days=rng.randint(0, 300)),
            }
        )
    return updates + rng.choices(updates, k=200)


def _format_csv_line(values: list, quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
    return buffer.getvalue().replace("\n", " ")


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    headers = {
        "a plain+1%.csv": list(ORDER_COLUMNS),
        "B_reordered.csv": list(ORDER_COLUMNS[::-1]),
        "c_quoted.csv": list(ORDER_COLUMNS),
        "d_narrow.csv": ["OrderID", "Quantity", "NetSales", " Profit", "customerid"],
        "é_extras.csv": [
            *ORDER_COLUMNS,
            "Notes",
            "Quantity",
            "",
            "a.b `c`",
            "Notes",
            "FileName",
        ],
    }
    files = {"f_header_only.csv": [",".join(ORDER_COLUMNS)], "g_blank.csv": ["", ""]}
    feed = _generate_order_feed(rng, 200)
    for file_name, header in headers.items():
        quoting = csv.QUOTE_ALL if "quoted" in file_name else csv.QUOTE_MINIMAL
        header_line = _format_csv_line(header, quoting)
        lines = ["\ufeff" + header_line] if "quoted" in file_name else ["", header_line]
        for order in rng.sample(feed, 90):
            if rng.random() < 0.4:
                dirty_column = rng.choice(
                    ["OrderID", "Year", "Quantity", "NetSales", "Profit"]
                )
                order = order | {dirty_column: rng.choice(CSV_NUMBERS)}
            values = [order.get(column, 'see, "note"') for column in header]
            fields = rng.choice(
                [values] * 12 + [values[:-2], values[:1], [*values, ""]]
            )
            lines += [
                _format_csv_line(fields, quoting),
                *rng.choice([[]] * 25 + [[""], [header_line], [" "]]),
            ]
        files[file_name] = lines
    return [
        {"FileName": file_name, "LineNo": line_no, "LineText": text}
        for file_name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all six input tables, keyed by table name."""
    rng = random.Random(seed)
    feed = _generate_order_feed(rng, 420)
    unpriced = [_generate_order(rng, i, 300) | {"OrderID": i} for i in range(300)]
    return {
        "raw_orders": feed,
        "order_csv_lines": _generate_csv_lines(rng),
        "order_corrections": _generate_corrections(rng, feed),
        "shipping_updates": _generate_shipping_updates(rng, feed),
        "unpriced_orders": unpriced + unpriced[:20],
        "product_catalog": [
            {
                "ProductName": name,
                "ProductCategory": rng.choice(CATEGORIES),
                "UnitPrice": 25.0,
            }
            for name in [*PRODUCTS, "Never sold"]
        ],
    }
