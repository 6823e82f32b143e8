"""CLI command handlers. Each returns the DataFrames to show or save, keyed by name."""

from argparse import Namespace
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from tillroll import files, schema
from tillroll.analytics import (
    customers,
    distributions,
    products,
    sales,
    sampling,
    trends,
)
from tillroll.maintenance import partitions
from tillroll.maintenance.erasure import erase_expired_customers
from tillroll.maintenance.id_blocks import IdBlockTable
from tillroll.maintenance.order_store import OrderStore
from tillroll.maintenance.rollups import MonthlyRollup
from tillroll.maintenance.star_schema import StarSchema
from tillroll.models import (
    baskets,
    daily_revenue,
    margins,
    outliers,
    purchase_paths,
    repeat_purchase,
    segments,
)
from tillroll.named_queries import get_named_queries
from tillroll.operators.cleaning import clean_orders
from tillroll.plans import etl, exports, reporting
from tillroll.plans.catalog_reports import run_sql_reports
from tillroll.plans.gated_publish import QualityGatedTable
from tillroll.plans.scan_cost import estimate_scan_costs
from tillroll.quality import acceptance, amounts, deliveries, duplicates
from tillroll.sources import parquet
from tillroll.sources.catalog import OrdersTable
from tillroll.sources.csv_reader import Deliveries
from tillroll.sources.synthetic import demo_price_list
from tillroll.streaming.ingest import CsvIngest
from tillroll.streaming.sales import FeedMonitor, RegionalSales, WeeklyRevenue
from tillroll.streaming.shipping import OrderDeliveries, ShippingState

Results = dict[str, DataFrame]

# Reports, checks and models whose only required input is clean orders.
ANALYSES = {
    analysis.__name__: analysis
    for analysis in (
        sales.regional_sales,
        sales.category_profitability,
        sales.category_contribution,
        sales.payment_shipping,
        sales.monthly_trend,
        sales.sales_totals,
        sales.kpi_summary,
        trends.monthly_growth,
        trends.region_year_over_year,
        trends.daily_order_velocity,
        products.top_products_per_region,
        products.product_abc_classes,
        products.discount_profitability,
        products.price_volume_bridge,
        products.product_price_history,
        customers.customer_rfm_scores,
        customers.customer_order_sequence,
        customers.customer_cohort_retention,
        customers.customer_revenue_deciles,
        distributions.order_value_percentiles,
        distributions.approx_order_value_quantiles,
        distributions.approx_frequent_customers,
        sampling.stratified_sample,
        amounts.amount_reconciliation,
        duplicates.suspected_double_orders,
        baskets.product_affinity,
        baskets.recommend_products,
        purchase_paths.next_purchase_rank,
        outliers.order_value_outliers,
        margins.margin_effects,
        margins.discount_response_fit,
        segments.customer_segments,
        repeat_purchase.repeat_purchase_model,
        daily_revenue.revenue_forecast,
        daily_revenue.daily_revenue_anomalies,
    )
}

STREAMS = {
    "csv": CsvIngest,
    "regional-sales": RegionalSales,
    "weekly-revenue": WeeklyRevenue,
    "feed-monitor": FeedMonitor,
    "shipping-state": ShippingState,
    "deliveries": OrderDeliveries,
}

# Maps each merge kind to its input schema and the OrderStore method that applies it.
MERGES = {
    "orders": (schema.RAW_ORDER_SCHEMA, OrderStore.load),
    "corrections": (schema.CORRECTION_SCHEMA, OrderStore.correct),
    "statuses": (schema.SHIPPING_UPDATE_SCHEMA, OrderStore.update_status),
}


def _build_load_options(args: Namespace) -> etl.LoadOptions:
    return etl.LoadOptions(args.strict, args.missing, args.date_format, args.multi_line)


def _read_clean_orders(spark: SparkSession, path: str) -> DataFrame:
    return parquet.read_parquet(spark, path, schema.CLEAN_ORDER_SCHEMA)


def sample(spark: SparkSession, args: Namespace) -> Results:
    """Write reproducible sample orders as CSV."""
    if args.price_list:
        price_list = parquet.read_parquet(spark, args.price_list, schema.PRODUCT_SCHEMA)
    else:
        price_list = demo_price_list(spark)
    return {
        "sample": exports.export_sample(
            price_list, args.rows, args.seed, args.output_dir
        )
    }


def check_files(spark: SparkSession, args: Namespace) -> Results:
    """Validate the headers and values of CSV files before loading them."""
    csv_files = Deliveries.from_path(spark, args.csv_path, args.multi_line)
    return {
        "headers": deliveries.check_headers(csv_files),
        "bad_values": deliveries.count_type_errors(
            csv_files, args.missing, args.date_format
        ),
    }


def load(spark: SparkSession, args: Namespace) -> Results:
    """Clean CSV orders and publish them as unpartitioned and region-partitioned Parquet."""
    run = etl.run_etl(spark, args.csv_path, args.output_dir, _build_load_options(args))
    return {"audit": run.audit()}


def publish(spark: SparkSession, args: Namespace) -> Results:
    """Publish files with all required columns as a new table version if quality checks pass."""
    csv_files = Deliveries.from_path(spark, args.csv_path, args.multi_line)
    table = QualityGatedTable(spark, args.output_dir)
    table.publish(csv_files, _build_load_options(args))
    return {"files": table.account(csv_files)}


def report(spark: SparkSession, args: Namespace) -> Results:
    """Run the four standard reports, loading the CSV first if the table is missing."""
    options = _build_load_options(args)
    return reporting.run_reports(
        spark, args.csv_path, args.output_dir, options, args.places
    )


def check_table(spark: SparkSession, args: Namespace) -> Results:
    """Validate the ETL output against the acceptance rules and reconcile its two layouts."""
    flat = parquet.read_flat(spark, files.child(args.output_dir, etl.FLAT_DIR))
    partitioned = parquet.read_parquet(
        spark, files.child(args.output_dir, etl.BY_REGION_DIR), flat.schema
    )
    return {
        "rules": acceptance.check_orders(flat, rows_written=partitioned.count()),
        "layouts": partitions.reconcile_layouts(flat, partitioned),
    }


def catalog(spark: SparkSession, args: Namespace) -> Results:
    """Register or refresh an external table over ETL output or an order store, then run SQL."""
    table = OrdersTable(spark, args.database, args.table)
    if files.is_write_complete(
        spark, location := files.child(args.output_dir, etl.BY_REGION_DIR)
    ):
        table.declare(location, parquet.read_stored_schema(spark, location))
    elif IdBlockTable.exists(spark, args.output_dir):
        OrderStore(spark, args.output_dir).declare(table)
    else:
        raise FileNotFoundError(f"No finished load or order store at {args.output_dir}")
    if args.sql:
        return {
            path.stem: spark.sql(path.read_text(encoding="utf-8")) for path in args.sql
        }
    return run_sql_reports(table)


def sync_catalog(spark: SparkSession, args: Namespace) -> Results:
    """Add new region partitions to a catalog table and drop those that no longer exist."""
    return {
        "regions": partitions.sync_catalog(
            OrdersTable(spark, args.database, args.table)
        )
    }


def scan_cost(spark: SparkSession, args: Namespace) -> Results:
    """Compare the bytes each report scans in the CSV input and in the ETL output."""
    return {"scan_cost": estimate_scan_costs(spark, args.csv_path, args.output_dir)}


def analyse(spark: SparkSession, args: Namespace) -> Results:
    """Run reports, checks or models on a clean orders table."""
    orders = _read_clean_orders(spark, args.table_path)
    return {name: ANALYSES[name](orders) for name in args.analysis}


def export(spark: SparkSession, args: Namespace) -> Results:
    """Export a clean orders table as CSV."""
    return {
        "export": exports.export_orders(
            _read_clean_orders(spark, args.table_path), args.output_dir
        )
    }


def dashboard(spark: SparkSession, args: Namespace) -> Results:
    """Publish the dashboard dataset from a clean orders table."""
    orders = _read_clean_orders(spark, args.table_path)
    return {"dashboard": exports.refresh_dashboard(orders, args.output_dir)}


def quarantine(spark: SparkSession, args: Namespace) -> Results:
    """Quarantine raw orders rejected during cleaning, with the rejection reason."""
    raw_orders = parquet.read_parquet(spark, args.input_path, schema.RAW_ORDER_SCHEMA)
    return {"rejected": exports.quarantine_rejects(raw_orders, args.output_dir)}


def merge(spark: SparkSession, args: Namespace) -> Results:
    """Merge one batch of orders, corrections or status updates into an order store."""
    input_schema, merge_batch = MERGES[args.kind]
    if args.kind == "orders":
        input_schema = parquet.read_stored_schema(spark, args.input_path, input_schema)
    store = OrderStore(spark, args.output_dir)
    merge_batch(
        store, args.batch, parquet.read_parquet(spark, args.input_path, input_schema)
    )
    store.compact()
    return {}


def rollup(spark: SparkSession, args: Namespace) -> Results:
    """Build the region-by-month rollup if it is missing and apply a batch of corrections."""
    monthly_rollup = MonthlyRollup(spark, args.output_dir)
    monthly_rollup.build(_read_clean_orders(spark, args.table_path))
    monthly_rollup.correct(
        args.batch,
        parquet.read_parquet(spark, args.input_path, schema.CORRECTION_SCHEMA),
    )
    return {"summary": monthly_rollup.summary()}


def star(spark: SparkSession, args: Namespace) -> Results:
    """Load a batch of raw orders into the fact and dimension tables and validate their keys."""
    star_schema = StarSchema(spark, args.output_dir)
    star_schema.load(
        args.batch,
        parquet.read_parquet(spark, args.input_path, schema.RAW_ORDER_SCHEMA),
    )
    return {"keys": star_schema.check()}


def erase(spark: SparkSession, args: Namespace) -> Results:
    """Erase the IDs of customers past the retention period from the ETL output."""
    return {
        "erased": erase_expired_customers(spark, args.output_dir, args.retention_days)
    }


def backfill(spark: SparkSession, args: Namespace) -> Results:
    """Backfill the given region partitions of a table from raw orders."""
    orders = clean_orders(
        parquet.read_parquet(spark, args.input_path, schema.RAW_ORDER_SCHEMA)
    )
    partitions.backfill_region_partitions(
        orders.select(*schema.CLEAN_COLUMNS), args.table_path, args.region
    )
    return {}


def compact(spark: SparkSession, args: Namespace) -> Results:
    """Compact the small files in a region-partitioned table."""
    return {"regions": partitions.compact_region_partitions(spark, args.table_path)}


def stream(spark: SparkSession, args: Namespace) -> Results:
    """Run a streaming job that updates a table from one or two landing directories."""
    csv_options = [_build_load_options(args)] if args.job == "csv" else []
    job = STREAMS[args.job](spark, args.output_dir, *csv_options)
    if len(expected_dirs := signature(job.changes).parameters) != len(args.landing_dir):
        raise ValueError(
            f"{args.job} watches these folders: {', '.join(expected_dirs)}"
        )
    job.start(*args.landing_dir, every=args.every).awaitTermination()
    return {args.job: job.result()}


def query(spark: SparkSession, args: Namespace) -> Results:
    """Run named queries on a directory of input tables."""
    return {name: get_named_queries()[name](spark, args.data_dir) for name in args.name}
