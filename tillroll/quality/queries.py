"""Entry points that run the data quality checks on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import clean_orders
from tillroll.quality import (
    acceptance,
    amounts,
    completeness,
    deliveries,
    duplicates,
    follow_ups,
    profiling,
    rounding,
)
from tillroll.sources.tables import read_clean_feed, read_raw_feed, read_table
from tillroll.workspace import new_scratch_path


def etl_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean table and count the violations of each acceptance rule."""
    return acceptance.publish_and_check(
        read_clean_feed(spark, data_dir), new_scratch_path(spark, "orders")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw column's missing count, distinct count, range and maximum length."""
    return profiling.column_profile(read_raw_feed(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels with multiple spellings and the preferred spelling of each."""
    return profiling.label_variants(read_raw_feed(spark, data_dir))


def duplicate_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate orders, their conflicting columns and whether a valid copy was lost."""
    return duplicates.duplicate_order_conflicts(read_raw_feed(spark, data_dir))


def suspected_double_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate orders resubmitted under a new ID."""
    return duplicates.suspected_double_orders(read_clean_feed(spark, data_dir))


def amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report amounts that fail reconciliation, with their expected values."""
    return amounts.amount_reconciliation(read_clean_feed(spark, data_dir))


def list_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's orders with the price list."""
    price_list = read_table(spark, data_dir, "product_catalog")
    return amounts.list_price_check(read_clean_feed(spark, data_dir), price_list)


def order_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing order IDs."""
    return completeness.order_id_gaps(read_raw_feed(spark, data_dir))


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of order arrival delays per region, in days."""
    return completeness.arrival_delay_report(
        clean_orders(read_raw_feed(spark, data_dir))
    )


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the revenue added to each month by orders that arrived after its close."""
    return completeness.month_close_restatement(
        clean_orders(read_raw_feed(spark, data_dir))
    )


def status_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's status messages by validation result."""
    updates = read_table(spark, data_dir, "shipping_updates")
    return follow_ups.status_message_audit(read_raw_feed(spark, data_dir), updates)


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue before and after corrections, with a breakdown of the adjustments."""
    corrections = read_table(spark, data_dir, "order_corrections")
    return follow_ups.correction_impact(read_clean_feed(spark, data_dir), corrections)


def rounding_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly checkout revenue and profit with and without per-order rounding."""
    return rounding.compute_rounding_drift(
        read_table(spark, data_dir, "unpriced_orders")
    )
