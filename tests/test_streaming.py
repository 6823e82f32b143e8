"""Tests for streams that stop between writing a batch and checkpointing it, then resume."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    Stopped,
    list_data_files,
    make_df,
    make_raw_df,
    collect_sorted_tuples,
    collect_tuples,
)
from tillroll.plans.etl import LoadOptions
from tillroll.schema import SHIPPING_UPDATE_SCHEMA
from tillroll.streaming.ingest import CsvIngest
from tillroll.streaming.sales import FeedMonitor, RegionalSales, WeeklyRevenue
from tillroll.streaming.shipping import OrderDeliveries, ShippingState


@pytest.fixture
def land_orders(spark, tmp_path):
    def append_orders(*overrides):
        make_raw_df(spark, *overrides).write.mode("append").parquet(
            str(tmp_path / "orders")
        )
        return str(tmp_path / "orders")

    return append_orders


@pytest.fixture
def land_messages(spark, tmp_path):
    """Return a writer for shipping updates: (update ID, order ID, status, day of January 2025)."""

    def append_messages(*messages):
        rows = [
            dict(zip(SHIPPING_UPDATE_SCHEMA.names, (*message, datetime(2025, 1, day))))
            for *message, day in messages
        ]
        make_df(spark, rows, SHIPPING_UPDATE_SCHEMA).write.mode("append").parquet(
            str(tmp_path / "updates")
        )
        return str(tmp_path / "updates")

    return append_messages


@pytest.fixture
def stop_and_resume(monkeypatch):
    def run(job, *landing_dirs):
        original_store = job.store

        def store_then_stop(batch, changes):
            original_store(batch, changes)
            raise Stopped

        with monkeypatch.context() as patch:
            patch.setattr(job, "store", store_then_stop)
            with pytest.raises(StreamingQueryException, match="Stopped"):
                job.catch_up(*landing_dirs)
        resumed_query = job.start(*landing_dirs)
        resumed_query.awaitTermination()
        if not isinstance(job, FeedMonitor):
            assert not resumed_query.lastProgress.stateOperators
        before_compaction = collect_sorted_tuples(job.result())
        job.compact(max_files=1)
        assert collect_sorted_tuples(job.result()) == before_compaction

    return run


def test_regional_sales_ignores_duplicate_orders_and_replayed_batches(
    spark, tmp_path, land_orders, stop_and_resume
):
    job = RegionalSales(spark, str(tmp_path / "job"))
    job.catch_up(land_orders({}, {"Quantity": 0}))
    orders_with_duplicates = [
        {"RowSeq": 10 + order_id, "OrderID": order_id} for order_id in (1, 2, 3)
    ]
    stop_and_resume(job, land_orders(*orders_with_duplicates))

    assert collect_tuples(job.result()) == [("North", 2, 4, 200.0, 80.0, 40.0)]
    assert spark.read.parquet(job.table_path).first().TotalRevenue_USD == 200.0


def test_late_order_updates_its_event_time_windows(
    spark, tmp_path, land_orders, stop_and_resume
):
    job = WeeklyRevenue(spark, str(tmp_path / "job"))
    job.catch_up(land_orders({"OrderDate": "2025-01-03"}, {"OrderDate": "2025-12-01"}))
    stop_and_resume(
        job, land_orders({"RowSeq": 9, "OrderID": 9, "OrderDate": "2024-12-29"})
    )

    counts = dict(collect_tuples(job.result().select("WindowStart", "Orders")))
    assert sum(counts.values()) == 3 * 7
    assert {day for day in counts if counts[day] == 2} == {
        date(2024, 12, 28),
        date(2024, 12, 29),
    }


def test_feed_monitor_counts_each_row_exactly_once(
    spark, tmp_path, land_orders, stop_and_resume
):
    job = FeedMonitor(spark, str(tmp_path / "job"))
    job.catch_up(
        land_orders({"OrderID": None, "OrderDate": "soon"}, {"OrderDate": "2025-01-09"})
    )
    stop_and_resume(
        job, land_orders({"NetSales": float("nan"), "OrderDate": "2025-01-08"})
    )
    assert collect_tuples(job.result()) == [(date(2025, 1, 16), 3, 1, 1, 1, 1)]


def test_shipping_state_ignores_duplicate_and_stale_updates(
    spark, tmp_path, land_messages, stop_and_resume
):
    job = ShippingState(spark, str(tmp_path / "job"))
    job.catch_up(land_messages((2, 7, "Delivered", 20)))
    second_batch = [(2, 7, "Delivered", 20), (3, 7, "Shipped", 18), (4, 7, "", 25)]
    stop_and_resume(job, land_messages(*second_batch))
    assert collect_tuples(job.result()) == [
        (7, "Delivered", datetime(2025, 1, 20), 2, datetime(2025, 1, 18), 2)
    ]


def test_shipping_state_appends_without_rewriting_files(spark, tmp_path, land_messages):
    job = ShippingState(spark, str(tmp_path / "job"))
    job.catch_up(land_messages((1, 7, "Shipped", 2), (2, 8, "Shipped", 2)))
    files_before = list_data_files(tmp_path / "job")
    job.catch_up(land_messages((3, 7, "Delivered", 5)))
    assert list_data_files(tmp_path / "job") > files_before
    assert spark.read.parquet(job.seen_path).columns == [
        "OrderID",
        "UpdateID",
        "Batch",
        "IdBlock",
    ]

    job.compact(max_files=1)
    compacted = spark.read.parquet(job.table_path).select(
        "OrderID", "ShippingStatus", "Updates"
    )
    assert collect_sorted_tuples(compacted) == [(7, "Delivered", 2), (8, "Shipped", 1)]


def test_delivery_matches_order_regardless_of_arrival_order(
    spark, tmp_path, land_orders, land_messages, stop_and_resume
):
    job = OrderDeliveries(spark, str(tmp_path / "job"))
    early_updates = [(1, 3, "Delivered", 14), (2, 3, "Delivered", 17)]
    job.catch_up(land_orders({}, {}), land_messages(*early_updates))
    stop_and_resume(
        job,
        land_orders({"RowSeq": 3, "OrderID": 3}),
        land_messages((3, 1, "Delivered", 29), (4, 2, "Delivered", 30)),
    )
    assert collect_sorted_tuples(
        job.result().select("OrderID", "DeliveredAt", "Confirmed")
    ) == [
        (1, datetime(2025, 1, 29), True),
        (2, None, False),
        (3, datetime(2025, 1, 17), True),
    ]


def test_csv_precedence_follows_file_name_not_arrival_order(
    spark, tmp_path, stop_and_resume
):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    job = CsvIngest(spark, str(tmp_path / "job"))
    # All rows, including the malformed one, are synthetic test data.
    (landing_dir / "b.csv").write_text(
        "OrderID,Quantity,NetSales\n1,1,10\n2,1,20\n3,1,30\n"
    )
    job.catch_up(str(landing_dir))
    (landing_dir / "a.csv").write_text(
        "NetSales,Quantity,OrderID\n11,1,1\n22,two,2\n44,1,4\n"
    )
    stop_and_resume(job, str(landing_dir))

    assert collect_sorted_tuples(job.result().select("OrderID", "NetSales")) == [
        (1, 11),
        (3, 30),
        (4, 44),
    ]
    assert collect_tuples(job.problems().select("FileName", "Text")) == [
        ("a.csv", "two")
    ]


def test_csv_ingest_applies_load_options_and_preserves_extra_columns(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    options = LoadOptions(strict=True, missing_tokens=["-"], date_format="dd/MM/yyyy")
    job = CsvIngest(spark, str(tmp_path / "job"), options)
    header = "OrderID,Quantity,NetSales,OrderDate"
    (landing_dir / "a [1].csv").write_text(f"{header},Notes\n1,1,10,31/01/2025,NA\n")
    job.catch_up(str(landing_dir))
    (landing_dir / "b.csv").write_text(f"{header},notes,RowSeq\n2,1,10,-,gift,7\n")
    job.catch_up(str(landing_dir))
    (landing_dir / "c.csv").write_text(f"{header}\n3,1,10,soon\n")
    with pytest.raises(StreamingQueryException, match="1 unreadable values"):
        job.catch_up(str(landing_dir))

    assert collect_sorted_tuples(
        job.result().select("OrderDate", *job.orders.extra_columns.values())
    ) == [
        (datetime(2025, 1, 31), "NA", None, None),
        (None, None, "7", "gift"),
    ]
