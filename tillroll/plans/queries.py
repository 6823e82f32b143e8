"""Queries that run the batch jobs on a data directory's tables and write to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import sales
from tillroll.plans import etl, exports, reporting
from tillroll.plans.catalog_reports import run_sql_reports
from tillroll.plans.scan_cost import estimate_scan_costs
from tillroll.schema import CLEAN_COLUMNS, ORDER_COLUMNS
from tillroll.sources import parquet
from tillroll.sources.csv_archive import restore_files
from tillroll.sources.tables import read_clean_feed, read_raw_feed, read_table
from tillroll.workspace import new_scratch_path

FOCUS_REGIONS = ("Coral-Rim", "Ports/Free Zone")
FOCUS_COLUMNS = ("OrderID", "OrderDate", "CustomerRegion", "NetSales", "Profit")


def _restore_delivered_files(spark: SparkSession, data_dir: str) -> str:
    archive_df = read_table(spark, data_dir, "order_csv_lines")
    return restore_files(archive_df, new_scratch_path(spark, "deliveries"))


def csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered files into one typed table, matching columns by name."""
    lines = etl.load_csv(
        spark,
        _restore_delivered_files(spark, data_dir),
        new_scratch_path(spark, "load"),
    )
    return lines.rows().selectExpr("SourceLine.FileName", *ORDER_COLUMNS)


def etl_csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the delivered files, publish both layouts and return the flat table."""
    etl_run = etl.run_etl(
        spark, _restore_delivered_files(spark, data_dir), new_scratch_path(spark, "etl")
    )
    return etl_run.orders.selectExpr(*CLEAN_COLUMNS)


def etl_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL and return its loaded, duplicate, invalid and kept row counts."""
    return etl.run_etl(
        spark, _restore_delivered_files(spark, data_dir), new_scratch_path(spark, "etl")
    ).audit()


def analytics_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean table from the delivered files and union the four standard reports."""
    csv_path = _restore_delivered_files(spark, data_dir)
    return reporting.union_reports(
        reporting.run_reports(spark, csv_path, new_scratch_path(spark, "etl"))
    )


def scan_cost_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files and compare the bytes each report scans in each layout."""
    csv_path = _restore_delivered_files(spark, data_dir)
    output_dir = new_scratch_path(spark, "etl")
    etl.run_etl(spark, csv_path, output_dir)
    return estimate_scan_costs(spark, csv_path, output_dir)


def parquet_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean orders as unpartitioned Parquet and read them back by path."""
    path = new_scratch_path(spark, "orders")
    parquet.write_flat(read_clean_feed(spark, data_dir), path)
    return parquet.read_flat(spark, path)


def parquet_write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean orders as Parquet partitioned by region and read them back."""
    return parquet.write_by_region(
        read_clean_feed(spark, data_dir), new_scratch_path(spark, "orders")
    )


def region_pruned_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean orders partitioned by region, then read five columns from two partitions."""
    path = new_scratch_path(spark, "orders")
    parquet.write_by_region(read_clean_feed(spark, data_dir), path)
    return parquet.read_by_region(spark, path, FOCUS_REGIONS, FOCUS_COLUMNS)


def sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean orders and compute control totals from the written files."""
    stored_df = parquet.write_flat(
        read_clean_feed(spark, data_dir), new_scratch_path(spark, "orders")
    )
    return sales.sales_totals(stored_df)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean orders as CSV and read them back."""
    return exports.export_orders(
        read_clean_feed(spark, data_dir), new_scratch_path(spark, "export")
    )


def synthetic_orders_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export synthetic orders generated from the price list, matching the feed's row count."""
    return exports.export_sample(
        read_table(spark, data_dir, "product_catalog"),
        row_count=read_raw_feed(spark, data_dir).count(),
        seed=42,
        output_dir=new_scratch_path(spark, "export"),
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard's dataset and return it."""
    return exports.refresh_dashboard(
        read_clean_feed(spark, data_dir), new_scratch_path(spark, "export")
    )


def rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows dropped by cleaning and list them with their rejection reasons."""
    rejected_df = exports.quarantine_rejects(
        read_raw_feed(spark, data_dir), new_scratch_path(spark, "export")
    )
    return rejected_df.select("RowSeq", "OrderID", "FirstRowSeq", "Reason")
