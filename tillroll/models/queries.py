"""Named queries that fit models to the cleaned order feed in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.dates import to_day
from tillroll.models import (
    baskets,
    daily_revenue,
    margins,
    outliers,
    purchase_paths,
    repeat_purchase,
    segments,
)
from tillroll.models.holdout import hold_out_last_days
from tillroll.sources.tables import read_clean_feed


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products most often bought by each product's buyers."""
    return baskets.product_affinity(read_clean_feed(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products per customer, holding out the last 90 days for evaluation."""
    purchases = read_clean_feed(spark, data_dir).select(
        "CustomerID", "ProductName", to_day("OrderDate").alias("OrderDay")
    )
    with_day_offset, _ = hold_out_last_days(purchases.dropna(), 90)
    return baskets.recommend_products(with_day_offset.filter("Day < 0"))


def next_purchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank over purchase transitions."""
    return purchase_paths.next_purchase_rank(read_clean_feed(spark, data_dir))


def order_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose value is an outlier within their category."""
    return outliers.order_value_outliers(read_clean_feed(spark, data_dir))


def margin_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate product and customer margins, each adjusted for the other's effect."""
    return margins.margin_effects(read_clean_feed(spark, data_dir))


def discount_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress order quantity on discount for each category."""
    return margins.discount_response_fit(read_clean_feed(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five segments."""
    return segments.customer_segments(read_clean_feed(spark, data_dir))


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's probability of ordering within 90 days and the actual outcome."""
    return repeat_purchase.repeat_purchase_model(read_clean_feed(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's forecast and actual revenue for the last 28 days."""
    return daily_revenue.revenue_forecast(read_clean_feed(spark, data_dir))


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each region's daily revenue against its expected value and flag anomalies."""
    return daily_revenue.daily_revenue_anomalies(read_clean_feed(spark, data_dir))
