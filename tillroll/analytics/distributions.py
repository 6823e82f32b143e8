"""Order value and customer distributions, exact or cheaply estimated from bounded-size sketches."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.percentiles import exact_percentiles
from tillroll.workspace import materialize

# 2^15 registers: at most 32 KB per sketch, for a standard error of 0.6%.
_SKETCH_BITS = 15

# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 10_000


def order_value_percentiles(
    orders: DataFrame, percents: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute exact percentiles of net sales per region and category, without interpolation."""
    group_cols = ["CustomerRegion", "ProductCategory"]
    order_values = materialize(orders.select(*group_cols, "NetSales"))
    return exact_percentiles(order_values, group_cols, "NetSales", percents).selectExpr(
        *group_cols, "RowCount as Orders", *(f"P{p} as P{p}_USD" for p in percents)
    )


def approx_order_value_quantiles(
    orders: DataFrame, percents: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate net sales percentiles in a single pass, with one row per month and percentile."""
    estimates = F.percentile_approx(
        "NetSales", [p / 100 for p in percents], _QUANTILE_ACCURACY
    )
    monthly_quantiles = orders.groupBy("YearMonth").agg(
        F.count("*").alias("Orders"),
        F.map_from_arrays(F.lit(list(percents)), estimates).alias("At"),
    )
    exploded = monthly_quantiles.select(
        "*", F.explode("At").alias("Percentile", "OrderValue_USD")
    )
    return exploded.select("YearMonth", "Percentile", "Orders", "OrderValue_USD")


def customer_sketches(orders: DataFrame) -> DataFrame:
    """Build a storable HyperLogLog ``Sketch`` of customer IDs for each region and month."""
    return (
        orders.filter("CustomerID is not null")
        .groupBy("CustomerRegion", "YearMonth")
        .agg(F.hll_sketch_agg("CustomerID", _SKETCH_BITS).alias("Sketch"))
    )


def approx_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per region and month, per region, per month and overall.

    Merging sketches avoids double-counting customers who are active in several groups.
    """
    grain_expr = (
        "array('region_month', 'region', 'month', 'all')[int(grouping_id())] as Grain"
    )
    estimates = sketches.cube("CustomerRegion", "YearMonth").agg(
        F.expr(grain_expr),
        F.hll_sketch_estimate(F.hll_union_agg("Sketch")).alias("Customers"),
    )
    return estimates.select("Grain", "CustomerRegion", "YearMonth", "Customers")


def approx_frequent_customers(orders: DataFrame, share: float = 0.01) -> DataFrame:
    """Find heavy hitters: customers with at least ``share`` of their region's orders.

    False positives are possible, but never below half of ``share``. Each region uses a
    frequent-items sketch with a fixed number of counters, sized to keep the error of any count
    under a quarter of ``share``.
    """
    top_k = ceil(2 / share)
    max_items_tracked = ceil(20 / share)
    top_customers_by_region = (
        orders.filter("CustomerID is not null")
        .groupBy("CustomerRegion")
        .agg(
            F.count("*").alias("RegionOrders"),
            F.expr(
                f"approx_top_k(CustomerID, {top_k}, {max_items_tracked}) as Heaviest"
            ),
        )
    )
    return (
        top_customers_by_region.select(
            "*", F.inline("Heaviest").alias("CustomerID", "EstimatedOrders")
        )
        .filter(F.col("EstimatedOrders") >= 0.75 * share * F.col("RegionOrders"))
        .select("CustomerRegion", "CustomerID", "EstimatedOrders", "RegionOrders")
    )
