"""Test column expressions against Python reference arithmetic and parsers."""

import csv
import io
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.support import make_clean_df, collect_tuples
from tillroll.analytics import sales
from tillroll.functions import dates, money, numbers, text
from tillroll.plans.reporting import build_standard_reports


def evaluate(spark, expression, **columns):
    column = F.expr(expression) if isinstance(expression, str) else expression
    return (
        spark.createDataFrame(pa.table(columns)).select(column).toArrow()[0].to_pylist()
    )


def assert_maps(spark, expression, cases):
    assert dict(zip(cases, evaluate(spark, expression, x=list(cases)))) == cases


def round_half_up(value: Decimal) -> int:
    return int(value.quantize(Decimal(1), ROUND_HALF_UP))


def test_rounded_product_matches_decimal_half_up(spark):
    rng = random.Random(1)
    amounts = [rng.randint(-(10 ** rng.randint(1, 13)), 10**13) for _ in range(1500)]
    amounts += list(range(-250, 250))
    factors = [
        rng.choice([0.05, 0.125, 0.145, 0.285, 1.005, 1 / 3, 15.0]) for _ in amounts
    ]
    expected = [
        round_half_up(amount * Decimal(repr(factor)))
        for amount, factor in zip(amounts, factors)
    ]
    assert (
        evaluate(spark, money.rounded_product("w", "f"), w=amounts, f=factors)
        == expected
    )


def test_mean_and_percent_round_half_away_from_zero(spark):
    assert evaluate(spark, money.mean("t", "n"), t=[5, -5, 4, 7], n=[2, 2, 3, 0]) == [
        0.03,
        -0.03,
        0.01,
        None,
    ]
    parts = [1, -1, 9 * 10**18, 1]
    totals = [800, 800, 9 * 10**18, 0]
    assert evaluate(spark, money.percent("p", "w"), p=parts, w=totals) == [
        0.13,
        -0.13,
        100,
        None,
    ]


def test_margin_percent_matches_numpy(spark):
    profit = np.arange(-4000, 4000) / 100
    revenue = np.tile([32.0, 80.0, 3.0, 1600.0], 2000)
    margins = evaluate(spark, money.margin_percent("p", "r"), p=profit, r=revenue)
    assert margins == (profit / revenue * 100).round(2).tolist()


def test_decimal_parsing_is_strict(spark):
    valid = {
        "2": 2.0,
        " -2.50 ": -2.5,
        "+.5": 0.5,
        "5.": 5.0,
        "5e-2": 0.05,
        "1E+3": 1000.0,
    }
    invalid = [
        "$12.5",
        "1,000",
        "two",
        "inf",
        "NaN",
        "1e999",
        "1d",
        "0x1p3",
        ".",
        "",
        "1\t",
    ]
    assert_maps(spark, numbers.decimal_sql("x"), valid | dict.fromkeys(invalid))


def test_integer_parsing_rejects_fractions_and_overflow(spark):
    valid = {"2.0": 2, " +7 ": 7, "1e3": 1000, "250e-1": 25, "-0.0": 0}
    valid[f"{2**53 + 1}.0"] = 2**53 + 1
    invalid = ["2.5", "1e-1", str(2**63), "1e19", "2.0000000000000000000001", "٣"]
    assert_maps(spark, numbers.integer_sql("x"), valid | dict.fromkeys(invalid))
    assert_maps(
        spark, numbers.integer_sql("x", "int"), {str(2**31): None, "2025.0": 2025}
    )


def test_timestamp_parsing_accepts_only_strict_iso_dates(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2025-12-31T23:59:59": datetime(2025, 12, 31, 23, 59, 59),
    }
    invalid = [
        "2025-02-29",
        "2025-1-5",
        "2025-01-05 24:00:00",
        "2025-01-05\n",
        "0000-01-01",
    ]
    assert_maps(spark, dates.timestamp_sql("x"), valid | dict.fromkeys(invalid))


def test_custom_timestamp_format_ignores_dst_transitions(spark):
    cases = {"10/03/2024 02:30": datetime(2024, 3, 10, 2, 30), "2024-03-10": None}
    assert_maps(spark, dates.timestamp_sql("x", "dd/MM/yyyy HH:mm"), cases)


def test_split_csv_line_round_trips_csv_writer_output(spark):
    rng = random.Random(2)
    records = [
        [
            "".join(rng.choices('a ,"\\é\n', k=rng.randint(0, 5)))
            for _ in range(rng.randint(2, 6))
        ]
        for _ in range(1000)
    ]
    records.append(['"' * 50_000, "x" * 50_000])
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    assert evaluate(spark, text.split_csv_line("x"), x=lines) == records


def test_normalise_label_preserves_accents_and_tabs(spark):
    cases = {" CAFE\u0301  Bar ": "caf\u00e9 bar", "Cafe": "cafe", "a\tb": "a\tb"}
    assert_maps(spark, text.normalise_label("x"), cases)


def test_reports_aggregate_sub_cent_amounts(spark):
    amounts = [(0.004, -0.004), (0.004, -0.001), (0.0069, None)]
    orders = make_clean_df(
        spark, *({"NetSales": net, "Profit": profit} for net, profit in amounts)
    )
    metrics = ["TotalRevenue_USD", "TotalProfit_USD", "AvgOrderValue_USD"]
    assert collect_tuples(sales.kpi_summary(orders).select(*metrics)) == [
        (0.01, 0.0, 0.0)
    ]
    assert collect_tuples(sales.kpi_summary(orders, places=3).select(*metrics)) == [
        (0.02, -0.01, 0.01)
    ]
    assert collect_tuples(sales.kpi_summary(orders, places=12).select(*metrics)) == [
        (0.01, -0.01, 0.0)
    ]
    assert (
        build_standard_reports(orders, places=3)["monthly"].first().MonthlyRevenue_USD
        == 0.02
    )
