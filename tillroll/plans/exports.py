"""Jobs that publish one dataset each.

Each job writes to a subdirectory of its output directory, overwrites only that subdirectory on a
rerun, and returns the data read back from the written files.
"""

from pyspark.sql import DataFrame

from tillroll import files
from tillroll.analytics.sales import dashboard_cube
from tillroll.operators.cleaning import get_rejected_orders
from tillroll.sources.csv_writer import read_exported_csv, write_csv
from tillroll.sources.parquet import write_flat
from tillroll.sources.synthetic import sample_orders

ORDERS_CSV_DIR = "orders_csv"
SAMPLE_CSV_DIR = "sample_orders"
DASHBOARD_DIR = "dashboard"
QUARANTINE_DIR = "quarantine"


def export_orders(orders: DataFrame, output_dir: str) -> DataFrame:
    """Export orders as CSV for downstream tools."""
    path = write_csv(orders, files.child(output_dir, ORDERS_CSV_DIR))
    return read_exported_csv(orders.sparkSession, path)


def export_sample(
    price_list: DataFrame, row_count: int, seed: int, output_dir: str
) -> DataFrame:
    """Generate sample orders from a price list and write them as CSV that the ETL can load."""
    orders = sample_orders(price_list, row_count, seed)
    path = write_csv(orders, files.child(output_dir, SAMPLE_CSV_DIR))
    return read_exported_csv(orders.sparkSession, path)


def refresh_dashboard(orders: DataFrame, output_dir: str) -> DataFrame:
    """Publish the pre-aggregated KPI cube so that dashboards never need to scan orders."""
    return write_flat(dashboard_cube(orders), files.child(output_dir, DASHBOARD_DIR))


def quarantine_rejects(raw_orders: DataFrame, output_dir: str) -> DataFrame:
    """Quarantine the raw rows dropped by cleaning, with the reason, for the sender to review."""
    rejected_df = get_rejected_orders(raw_orders).hint("rebalance")
    return write_flat(rejected_df, files.child(output_dir, QUARANTINE_DIR))
