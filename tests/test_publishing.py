"""Test quality-gated publishing, the star schema and customer ID erasure, with failure recovery."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_SCALE_CONF,
    BULK_BYTES,
    Stopped,
    assert_same_table,
    make_large_orders,
    make_clean_df,
    list_data_files,
    make_raw_df,
    session_settings,
    collect_sorted_tuples,
    stop,
    measure_task_metric,
    collect_tuples,
)
from tillroll.maintenance.erasure import erase_expired_customers
from tillroll.maintenance.star_schema import StarSchema
from tillroll.operators.cleaning import standardise_orders
from tillroll.plans import etl
from tillroll.plans.gated_publish import QUALITY_GATE_COLUMNS
from tillroll.sources import parquet

HEADER = ",".join(QUALITY_GATE_COLUMNS)

# Synthetic CSV test data.
VALID_CSV = f"{HEADER}\n1,2025-01-02,C,A,X,1,0,10.5,4,Shipped\n,2025-01-02,C,A,X,1,0,1,4,Shipped\n"
MISSING_COLUMNS_CSV = "OrderID,OrderDate,CustomerID,CustomerRegion,quantity,NetSales,Profit\n1,,,,1,99,1\n"
INVALID_CSV = f"{HEADER}\n5,2025-01-02,C,A,X,0,0,10,4,Shipped\n"


def test_surrogate_keys_follow_first_valid_order_and_are_stable_on_retry(
    spark, tmp_path, monkeypatch
):
    star = StarSchema(spark, str(tmp_path))
    first_batch = make_raw_df(
        spark, {"CustomerID": "lost", "Quantity": 0}, {"CustomerID": "z"}, {}
    )
    second_batch = make_raw_df(
        spark,
        {"RowSeq": 4, "OrderID": 1, "CustomerID": "lost"},
        {"RowSeq": 5, "OrderID": None, "CustomerID": None, "OrderDate": "soon"},
        {"RowSeq": 6, "OrderID": 6, "CustomerID": "z", "CustomerRegion": "north"},
    )
    star.load("first", first_batch)
    files_before = list_data_files(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(star.facts, "record", stop)
        star.load("second", second_batch)
    with pytest.raises(ValueError, match="second"):
        star.load("third", second_batch)
    for batch_id in ("second", "second", "third"):
        star.load(batch_id, second_batch)

    keys_df = star.matched().select(
        "OrderID", "DateKey", "CustomerKey", "CustomerID", "RegionKey"
    )
    assert collect_sorted_tuples(keys_df) == [
        (2, 20250115, 1, "z", 1),
        (3, 20250115, 2, "CUST-1", 1),
        (6, 20250115, 1, "z", 2),
        (None, 0, 3, None, 1),
    ]
    assert list_data_files(tmp_path) > files_before
    assert star.check().filter("Passed").count() == 4

    region_dim = star.dimensions["region"]
    region_dim.read().drop("Batch").write.parquet(f"{region_dim.path}/Batch=doubled")
    assert collect_tuples(star.check().filter("not Passed")) == [("region", 4, False)]
    with pytest.raises(RuntimeError, match="region"):
        star.load("fourth", make_raw_df(spark, {"RowSeq": 7, "OrderID": 7}))


def test_star_schema_load_shuffles_only_stored_columns(spark, tmp_path):
    star = StarSchema(spark, str(tmp_path))
    orders = make_large_orders(spark).withColumns(
        {"PaymentMethod": F.col("ProductName"), "ProductName": F.lit("Lamp")}
    )
    with session_settings(spark, LARGE_SCALE_CONF):
        shuffle_bytes = measure_task_metric(
            spark, "shuffleWriteBytes", lambda: star.load("a/b=1", orders)
        )
    assert shuffle_bytes < BULK_BYTES / 4
    assert collect_tuples(star.facts.read().groupBy("Batch").count()) == [
        ("a/b=1", 2000)
    ]
    dates_df = star.matched().select("DateKey", "Year", "Month", "YearMonth").distinct()
    assert collect_tuples(dates_df) == [(20250115, 2025, "01", "2025-01")]


@pytest.fixture
def loaded(spark, tmp_path):
    """Write orders dated up to 2026-01-01, with customer GONE one day past the retention period."""
    order_dates = [
        ("GONE", "2024-12-31 23:59:59"),
        ("GONE", None),
        ("edge", "2025-01-01"),
        ("back", "2020-01-01"),
        ("back", "2025-06-01"),
        ("undated", None),
        (None, "2026-01-01"),
    ]
    overrides = [
        {"CustomerID": customer, "OrderDate": day} for customer, day in order_dates
    ]
    orders = make_clean_df(spark, *overrides).selectExpr("*", "'kept' as Notes")
    etl.write_layouts(orders, str(tmp_path))
    return orders


def assert_erased(spark, output_dir, orders):
    for layout in (etl.FLAT_DIR, etl.BY_REGION_DIR):
        stored_df = parquet.read_parquet(spark, str(output_dir / layout), orders.schema)
        assert_same_table(stored_df, orders.replace("GONE", None))
    for path in output_dir.rglob("*.parquet"):
        assert "GONE" not in str(pq.ParquetFile(path).read().to_pydict())


def test_erasure_removes_only_expired_ids_and_is_idempotent(spark, tmp_path, loaded):
    assert collect_tuples(erase_expired_customers(spark, str(tmp_path))) == [(1, 2)]
    files_after_erasure = list_data_files(tmp_path)
    assert collect_tuples(erase_expired_customers(spark, str(tmp_path))) == [(0, 0)]
    assert list_data_files(tmp_path) == files_after_erasure
    assert_erased(spark, tmp_path, loaded)


def test_erasure_interrupted_between_layouts_completes_on_retry(
    spark, tmp_path, loaded, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(parquet, "write_by_region", stop)
        erase_expired_customers(spark, str(tmp_path))
    assert collect_tuples(erase_expired_customers(spark, str(tmp_path))) == [(1, 2)]
    assert_erased(spark, tmp_path, loaded)


def test_erasure_does_not_shuffle_recent_orders_or_large_regions(spark, tmp_path):
    column_exprs = {
        "CustomerID": "if(OrderID <= 50, 'GONE', string(OrderID % 500))",
        "OrderDate": "if(OrderID > 100, '2026-01-01', if(OrderID > 9, '2020-01-01', null))",
        "CustomerRegion": "elt(int(least(OrderID % 100 + 1, 4)), null, 'Tiny', 'A/B', 'North')",
    }
    raw_df = make_large_orders(spark).withColumns(
        {name: F.expr(sql) for name, sql in column_exprs.items()}
    )
    orders = standardise_orders(raw_df)

    def load_and_erase():
        etl.write_layouts(orders, str(tmp_path))
        assert collect_tuples(erase_expired_customers(spark, str(tmp_path))) == [
            (1, 50)
        ]

    with session_settings(spark, LARGE_SCALE_CONF):
        assert (
            measure_task_metric(spark, "shuffleWriteBytes", load_and_erase)
            < BULK_BYTES / 2
        )
    assert_erased(spark, tmp_path, orders)
    assert (
        len(list_data_files(tmp_path / etl.BY_REGION_DIR / "CustomerRegion=Tiny")) == 1
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
