"""Merge jobs that read tables from a data directory and write their output to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from tillroll import files
from tillroll.maintenance import history
from tillroll.maintenance.erasure import erase_expired_customers
from tillroll.maintenance.rollups import MonthlyRollup
from tillroll.maintenance.star_schema import DIMENSIONS, MEASURES, StarSchema
from tillroll.plans import etl
from tillroll.sources.batches import split_batches
from tillroll.sources.parquet import read_by_region, write_flat
from tillroll.sources.tables import read_clean_feed, read_raw_feed, read_table
from tillroll.workspace import new_scratch_path


def monthly_rollup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary by region and month, then apply two batches of corrections."""
    rollup = MonthlyRollup(spark, new_scratch_path(spark, "rollup"))
    rollup.build(read_clean_feed(spark, data_dir))
    corrections = read_table(spark, data_dir, "order_corrections")
    for index, batch in enumerate(split_batches(corrections, "ReceivedAt", count=2)):
        rollup.correct(str(index), batch)
    return rollup.summary()


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table of all order versions and return it."""
    corrections = read_table(spark, data_dir, "order_corrections")
    versions = history.order_version_history(
        read_clean_feed(spark, data_dir), corrections
    )
    return write_flat(versions, new_scratch_path(spark, "history"))


def star_schema_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into a star schema in two batches and return the facts joined to dimensions."""
    star = StarSchema(spark, new_scratch_path(spark, "star"))
    for index, batch in enumerate(
        split_batches(read_raw_feed(spark, data_dir), "RowSeq", count=2)
    ):
        star.load(f"batch-{index}", batch)
    dim_columns = [
        name for key, attributes in DIMENSIONS.values() for name in (key, *attributes)
    ]
    return (
        star.matched()
        .select("OrderID", *dim_columns, *MEASURES)
        .drop("Day", "Year", "Month")
    )


def customer_id_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both layouts, erase ids inactive for over a year and return the partitioned layout."""
    output_dir = new_scratch_path(spark, "orders")
    etl.write_layouts(read_clean_feed(spark, data_dir), output_dir)
    erase_expired_customers(spark, output_dir, retention_days=365)
    return read_by_region(spark, files.child(output_dir, etl.BY_REGION_DIR))
