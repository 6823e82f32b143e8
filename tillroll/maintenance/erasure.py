"""Erase the ids of customers past the retention period from the flat and partitioned layouts."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import files
from tillroll.functions.dates import to_day
from tillroll.operators.joins import null_safe_join, salted_join
from tillroll.operators.totals import totals
from tillroll.plans import etl
from tillroll.settings import BROADCAST_BYTES
from tillroll.sources import parquet

log = logging.getLogger(__name__)

# Holds the erased table while the layouts are being replaced, and afterwards only the report.
_STAGING_DIR = "_erasure"


def erase_expired_customers(
    spark: SparkSession, output_dir: str, retention_days: int = 365
) -> DataFrame:
    """Set ``CustomerID`` to null on all orders of expired customers, in both stored layouts.

    A customer has expired if their latest order date is more than ``retention_days`` before the
    latest order date in the table. Customers with only undated orders never expire. Returns one
    row with the counts of affected ``Customers`` and ``Orders``. No other data changes, and the
    erasure is idempotent.

    The erased table is staged and validated before either layout is overwritten, and a run that
    was interrupted while overwriting them resumes from the staged copy. No remaining file contains
    an erased id.
    """
    staged_path, counts_path = (
        files.child(output_dir, _STAGING_DIR, name) for name in ("orders", "counts")
    )
    flat_path = files.child(output_dir, etl.FLAT_DIR)
    if etl.has_both_layouts(spark, output_dir):
        orders = parquet.read_flat(spark, flat_path)
        _stage_erasure(orders, retention_days, files.child(output_dir, _STAGING_DIR))
    elif not (
        files.is_write_complete(spark, staged_path)
        and files.is_write_complete(spark, counts_path)
    ):
        raise FileNotFoundError(f"No finished load at {output_dir}")

    counts = spark.read.parquet(counts_path).first()
    if counts.Orders:
        erased = parquet.read_flat(spark, staged_path)
        flat = etl.write_layouts(erased, output_dir)
        by_region = parquet.read_by_region(
            spark, files.child(output_dir, etl.BY_REGION_DIR)
        )
        _check_totals_unchanged(erased, flat, by_region)
    log.info("Erased the ids of %d customers on %d orders", *counts)
    return parquet.write_flat(
        _build_counts_df(spark, *counts), files.child(output_dir, _STAGING_DIR)
    )


def _stage_erasure(orders: DataFrame, retention_days: int, staging_dir: str) -> None:
    """Stage the erased table if any customer has expired, then write the counts as a commit marker.

    The customer list is also written to the staging directory, because an interrupted run would
    leave it behind in scratch space.
    """
    spark = orders.sparkSession
    customers = parquet.write_flat(
        orders.groupBy("CustomerID").agg(
            F.max(to_day("OrderDate")).alias("LastDay"), F.count("*").alias("Orders")
        ),
        files.child(staging_dir, "customers"),
    )
    latest_day = F.lit(customers.agg(F.max("LastDay")).first()[0])

    def is_past_retention(day: Column) -> Column:
        return F.datediff(latest_day, day) > retention_days

    has_expired = (
        F.isnotnull("CustomerID") & is_past_retention(F.col("LastDay"))
    ).eqNullSafe(True)
    agg_exprs = (
        "count(*)",
        "nvl(sum(Orders), 0)",
        "sum(32L + octet_length(string(CustomerID)))",
    )
    *counts, estimated_bytes = (
        customers.filter(has_expired).selectExpr(*agg_exprs).first()
    )
    if counts[0]:
        expiry_flags = customers.select("CustomerID", has_expired, "Orders").toDF(
            "CustomerID", "_HasExpired", "_Orders"
        )
        if estimated_bytes <= BROADCAST_BYTES.value(spark):
            expired = expiry_flags.filter("_HasExpired").drop("_Orders")
            flagged = null_safe_join(
                orders, F.broadcast(expired), ["CustomerID"], "left"
            )
        else:
            # Recent orders cannot belong to an expired customer, so they can skip the shuffle.
            is_recent = is_past_retention(to_day("OrderDate")).eqNullSafe(False)
            candidates = orders.filter(~is_recent)
            flagged = salted_join(
                candidates,
                expiry_flags,
                ["CustomerID"],
                match_nulls=True,
                rows_per_key="_Orders",
            ).unionByName(orders.filter(is_recent), allowMissingColumns=True)
        masked_id = F.expr("if(_HasExpired, null, CustomerID)")
        erased = flagged.withColumn("CustomerID", masked_id).drop(
            "_HasExpired", "_Orders"
        )
        _check_totals_unchanged(
            orders, parquet.write_flat(erased, files.child(staging_dir, "orders"))
        )
    parquet.write_flat(
        _build_counts_df(spark, *counts), files.child(staging_dir, "counts")
    )


def _build_counts_df(
    spark: SparkSession, customer_count: int, order_count: int
) -> DataFrame:
    one_row = spark.range(0, 1, numPartitions=1)
    return one_row.selectExpr(
        f"{customer_count}L as Customers", f"{order_count}L as Orders"
    )


def _check_totals_unchanged(*dfs: DataFrame) -> None:
    distinct_totals = {
        totals(df).select("RowCount", "RevenueCents").first() for df in dfs
    }
    if len(distinct_totals) > 1:
        raise RuntimeError(
            f"Erasing ids changed the rows or the revenue: {distinct_totals}"
        )
