"""Analytics queries over the cleaned order feed in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import (
    customers,
    distributions,
    fulfilment,
    products,
    sales,
    trends,
)
from tillroll.analytics.sampling import stratified_sample
from tillroll.sources.parquet import write_flat
from tillroll.sources.tables import read_clean_feed, read_table
from tillroll.workspace import new_scratch_path


def regional_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, units, revenue, profit and average margin per region."""
    return sales.regional_sales(read_clean_feed(spark, data_dir))


def category_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, units, revenue, average order value and profit per category."""
    return sales.category_profitability(read_clean_feed(spark, data_dir))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category report without units, as used by the reporting job."""
    return sales.category_summary(read_clean_feed(spark, data_dir))


def category_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's percentage of total revenue."""
    return sales.category_contribution(read_clean_feed(spark, data_dir))


def payment_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and revenue by payment method and shipping status."""
    return sales.payment_shipping(read_clean_feed(spark, data_dir))


def payment_shipping_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the payment and shipping report."""
    return sales.payment_shipping_head(read_clean_feed(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, units, revenue, profit and average margin per month."""
    return sales.monthly_trend(read_clean_feed(spark, data_dir))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, revenue and profit per month, as used by the reporting job."""
    return sales.monthly_summary(read_clean_feed(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall KPIs for dashboard cards."""
    return sales.kpi_summary(read_clean_feed(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month revenue growth."""
    return trends.monthly_growth(read_clean_feed(spark, data_dir))


def region_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per region with year-over-year growth and year-to-date totals."""
    return trends.region_year_over_year(read_clean_feed(spark, data_dir))


def daily_order_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily orders and revenue per region with 7-day and 28-day rolling totals."""
    return trends.daily_order_velocity(read_clean_feed(spark, data_dir))


def top_products_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue in each region."""
    return products.top_products_per_region(read_clean_feed(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's revenue rank and ABC class."""
    return products.product_abc_classes(read_clean_feed(spark, data_dir))


def discount_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost, revenue and profit by category and discount level."""
    return products.discount_profitability(read_clean_feed(spark, data_dir))


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each category's yearly revenue change by volume, price, new and lost products."""
    return products.price_volume_bridge(read_clean_feed(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history with the months it sold at each price."""
    return products.product_price_history(read_clean_feed(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's recency, frequency and monetary value (RFM) from 1 to 5."""
    return customers.customer_rfm_scores(read_clean_feed(spark, data_dir))


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's orders, adding the time between orders and cumulative spend."""
    return customers.customer_order_sequence(read_clean_feed(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retained customers and their revenue for each monthly cohort."""
    return customers.customer_cohort_retention(read_clean_feed(spark, data_dir))


def customer_revenue_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per customer decile, highest first."""
    return customers.customer_revenue_deciles(read_clean_feed(spark, data_dir))


def open_order_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog of undelivered orders by region, status and age."""
    updates = read_table(spark, data_dir, "shipping_updates")
    return fulfilment.open_order_ageing(read_clean_feed(spark, data_dir), updates)


def delivery_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order-to-delivery lead times in days by region and month."""
    updates = read_table(spark, data_dir, "shipping_updates")
    return fulfilment.delivery_lead_times(read_clean_feed(spark, data_dir), updates)


def return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate and returned value of completed orders per category."""
    updates = read_table(spark, data_dir, "shipping_updates")
    return fulfilment.return_rates(read_clean_feed(spark, data_dir), updates)


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact order value percentiles by region and category."""
    return distributions.order_value_percentiles(read_clean_feed(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of order value per month."""
    return distributions.approx_order_value_quantiles(read_clean_feed(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a customer sketch per region and month, then estimate distinct counts from them."""
    sketches = distributions.customer_sketches(read_clean_feed(spark, data_dir))
    stored_sketches = write_flat(sketches, new_scratch_path(spark, "customer-sketches"))
    return distributions.approx_distinct_customers(stored_sketches)


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who place approximately 1% or more of a region's orders."""
    return distributions.approx_frequent_customers(read_clean_feed(spark, data_dir))


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted 1% sample of orders, stratified by region."""
    orders = read_clean_feed(spark, data_dir)
    return stratified_sample(
        orders.select("OrderID", "CustomerRegion", "YearMonth", "NetSales")
    )
