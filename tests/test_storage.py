"""Test Parquet layouts, the catalog table, exports and scratch storage."""

import csv
from collections import Counter
from datetime import datetime
from math import sqrt
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest

from tests.support import (
    as_pandas,
    assert_same_table,
    make_clean_df,
    list_data_files,
    make_raw_df,
    session_settings,
    collect_sorted_tuples,
    collect_tuples,
)
from tillroll import workspace
from tillroll.plans import exports
from tillroll.schema import CLEAN_COLUMNS, ORDER_COLUMNS, RAW_ORDER_SCHEMA
from tillroll.sources import csv_writer, parquet
from tillroll.sources.synthetic import demo_price_list, sample_orders
from tillroll.sources.tables import read_table

REGIONS = [
    "Ports/Free Zone",
    "North",
    "north ",
    "007",
    "a%2Fb+c=d",
    None,
    "_x",
    "..",
    "*",
    " ",
]


@pytest.fixture(scope="module")
def orders(spark):
    return make_clean_df(spark, *({"CustomerRegion": region} for region in REGIONS))


def test_partition_pruning_skips_unselected_regions(spark, orders, tmp_path):
    parquet.write_by_region(orders, str(tmp_path))
    for path in (tmp_path / "CustomerRegion=North").glob("*.parquet"):
        path.write_bytes(b"corrupted on purpose, made up for the test")

    selected_regions = ["Ports/Free Zone", "007", None, "Nowhere"]
    actual = parquet.read_by_region(
        spark, str(tmp_path), selected_regions, ["OrderID", "CustomerRegion"]
    )
    assert collect_sorted_tuples(actual) == [
        (1, "Ports/Free Zone"),
        (4, "007"),
        (6, None),
    ]


def test_reads_nanosecond_timestamps_written_by_pandas(spark, tmp_path):
    timestamp = datetime(2025, 1, 2, 3, 4, 5)
    pd.DataFrame({"OrderDate": pd.to_datetime([timestamp]).as_unit("ns")}).to_parquet(
        tmp_path / "f"
    )
    with session_settings(spark, {"spark.sql.legacy.parquet.nanosAsLong": True}):
        assert collect_tuples(parquet.read_flat(spark, str(tmp_path / "f"))) == [
            (timestamp,)
        ]


def test_export_writes_standard_csv(spark, tmp_path):
    names = [
        '27", wide',
        " padded ",
        "back\\",
        "NA",
        "青",
        "two\nlines",
        "a\r\nb",
        "a\rb",
        None,
    ]
    orders = make_clean_df(
        spark, *({"ProductName": name, "NetSales": 12345678.9} for name in names)
    )
    exports.export_orders(make_clean_df(spark, {"OrderID": 99}), str(tmp_path))
    exported_df = exports.export_orders(orders, str(tmp_path))

    records = []
    for path in (tmp_path / exports.ORDERS_CSV_DIR).glob("*.csv"):
        with open(path, newline="", encoding="utf-8") as file:
            reader = csv.DictReader(file)
            assert tuple(reader.fieldnames) == ORDER_COLUMNS
            records += reader
    records.sort(key=lambda record: record["OrderID"])
    assert [record["ProductName"] for record in records] == [
        name or "" for name in names
    ]
    assert {(r["OrderDate"], r["Month"], float(r["NetSales"])) for r in records} == {
        ("2025-01-15", "01", 12345678.9)
    }
    assert collect_sorted_tuples(exported_df.select("OrderID", "ProductName")) == list(
        enumerate(names, 1)
    )


def test_export_limits_rows_per_file(spark, orders, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_writer, "ROWS_PER_FILE", 4)
    assert exports.export_orders(orders.coalesce(1), str(tmp_path)).count() == len(
        REGIONS
    )
    assert len(list(tmp_path.rglob("*.csv"))) == 3


def test_quarantine_preserves_raw_columns_and_overwrites_previous_output(
    spark, tmp_path
):
    exports.quarantine_rejects(
        make_raw_df(spark, {"Quantity": 0}, {"Quantity": 0}), str(tmp_path)
    )
    quarantine_df = exports.quarantine_rejects(
        make_raw_df(spark, {"NetSales": -1.0}), str(tmp_path)
    )
    assert quarantine_df.columns == [*RAW_ORDER_SCHEMA.names, "FirstRowSeq", "Reason"]
    assert collect_tuples(quarantine_df.select("Reason")) == [("negative_net_sales",)]


def test_sample_orders_match_expected_distributions(spark, retail_dir, tmp_path):
    price_list = read_table(spark, retail_dir, "product_catalog")
    count = 30_000
    sample = as_pandas(exports.export_sample(price_list, count, 42, str(tmp_path)))
    products = as_pandas(price_list)

    assert sorted(sample.OrderID) == list(range(1001, 1001 + count))
    assert not sample.isna().any(axis=None)
    assert len(sample.merge(products)) == count
    assert (
        sample.Year.astype(str) + "-" + sample.Month == sample.OrderDate.str[:7]
    ).all()
    assert (sample.NetSales - sample.COGS - sample.Profit).abs().max() < 1e-6

    populations = {
        "CustomerRegion": "North America,Europe,Asia-Pacific,Latin America,Middle East".split(
            ","
        ),
        "PaymentMethod": [
            "Credit Card",
            "Bank Transfer",
            "PayPal",
            "Corporate Invoice",
        ],
        "DiscountPct": [0, 0.05, 0.1, 0.15, 0.2],
        "ShippingStatus": ["Delivered"] * 60 + ["Shipped"] * 20 + ["Processing"] * 20,
        "OrderDate": pd.date_range("2025-01-01", "2025-12-31").strftime("%Y-%m-%d"),
        "CustomerID": [f"CUST-{number}" for number in range(100, 1000)],
        "Quantity": range(1, 11),
        "ProductCategory": products.ProductCategory.unique(),
    }
    for column, population in populations.items():
        observed_counts = Counter(sample[column])
        assert set(observed_counts) == set(population)
        for value, weight in Counter(population).items():
            expected_count = count * weight / len(population)
            assert (
                abs(observed_counts[value] - expected_count)
                <= 6 * sqrt(expected_count) + 6
            )


def test_sample_orders_depend_only_on_seed(spark):
    baseline = sample_orders(demo_price_list(spark), 500, seed=7).toArrow()
    with session_settings(spark, {"spark.sql.leafNodeDefaultParallelism": 3}):
        assert_same_table(sample_orders(demo_price_list(spark), 500, seed=7), baseline)
    assert collect_sorted_tuples(
        sample_orders(demo_price_list(spark), 500, seed=8)
    ) != collect_sorted_tuples(baseline)


def test_scratch_tables_remain_in_checkpoint_dir_until_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = workspace.materialize(spark.range(3))
    files_before = list_data_files(checkpoint_dir)
    with workspace.scratch_scope(spark):
        workspace.materialize(spark.range(3))
        assert list_data_files(checkpoint_dir) > files_before
    assert list_data_files(checkpoint_dir) == files_before
    assert outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=context), "stage"
        )
