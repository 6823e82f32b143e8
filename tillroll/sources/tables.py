"""Read the input tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillroll import files, schema
from tillroll.operators.cleaning import clean_orders

TABLE_SCHEMAS = {
    "raw_orders": schema.RAW_ORDER_SCHEMA,
    "order_csv_lines": schema.CSV_LINE_SCHEMA,
    "order_corrections": schema.CORRECTION_SCHEMA,
    "shipping_updates": schema.SHIPPING_UPDATE_SCHEMA,
    "unpriced_orders": schema.UNPRICED_ORDER_SCHEMA,
    "product_catalog": schema.PRODUCT_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        files.child(data_dir, f"{name}.parquet")
    )


def read_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw order feed."""
    return read_table(spark, data_dir, "raw_orders")


def read_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the order feed, returning the 20 columns of the clean schema."""
    return clean_orders(read_raw_feed(spark, data_dir)).drop("RowSeq", "ReceivedAt")
