"""Replay historical data from a data directory through the streaming jobs.

The data is split into three batches, and the job restarts from its checkpoint for each one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schema import CLEAN_COLUMNS
from tillroll.sources.batches import split_batches
from tillroll.sources.csv_archive import restore_files
from tillroll.sources.tables import read_table
from tillroll.streaming.ingest import CsvIngest
from tillroll.streaming.job import StreamJob
from tillroll.streaming.sales import FeedMonitor, RegionalSales, WeeklyRevenue
from tillroll.streaming.shipping import OrderDeliveries, ShippingState
from tillroll.workspace import new_scratch_path

_ARRIVAL_ORDER_COLUMNS = {
    "raw_orders": "RowSeq",
    "shipping_updates": "ReceivedAt",
    "order_csv_lines": "FileName",
}


def _split_into_arrival_batches(
    spark: SparkSession, data_dir: str, table: str
) -> list[DataFrame]:
    return split_batches(
        read_table(spark, data_dir, table), _ARRIVAL_ORDER_COLUMNS[table]
    )


def _replay_stream(
    spark: SparkSession, data_dir: str, job_class: type[StreamJob], *tables: str
) -> DataFrame:
    job = job_class(spark, new_scratch_path(spark, "stream"))
    landing_dirs = {table: new_scratch_path(spark, "landing") for table in tables}
    for batches in zip(
        *(_split_into_arrival_batches(spark, data_dir, table) for table in tables)
    ):
        for table, batch_df in zip(tables, batches):
            batch_df.write.mode("append").parquet(landing_dirs[table])
        job.catch_up(*landing_dirs.values())
    return job.result()


def stream_regional_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order feed and return the regional sales report."""
    return _replay_stream(spark, data_dir, RegionalSales, "raw_orders")


def stream_weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order feed and return the sliding seven-day totals per category."""
    return _replay_stream(spark, data_dir, WeeklyRevenue, "raw_orders")


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order feed and return its daily data quality metrics."""
    return _replay_stream(spark, data_dir, FeedMonitor, "raw_orders")


def stream_shipping_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the status updates and return each order's shipping state."""
    return _replay_stream(spark, data_dir, ShippingState, "shipping_updates")


def stream_order_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both streams and return the open orders, flagged if confirmed as delivered on time."""
    return _replay_stream(
        spark, data_dir, OrderDeliveries, "raw_orders", "shipping_updates"
    )
