"""Cleaning and pricing queries over the tables in a data directory.

Each cleaning rule can also be run in isolation to inspect its effect on every row of the feed.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning, pricing
from tillroll.schema import AMOUNT_COLUMNS
from tillroll.sources.tables import read_clean_feed, read_raw_feed, read_table


def _read_normalised_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.normalise_missing_values(read_raw_feed(spark, data_dir))


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, valid orders with parsed dates, defaults and profit margins."""
    return read_clean_feed(spark, data_dir)


def dedupe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each order, whether or not it is valid."""
    return cleaning.dedupe_orders(_read_normalised_feed(spark, data_dir))


def parse_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's order date as a timestamp, or null if it cannot be parsed."""
    parsed_df = cleaning.parse_order_date(_read_normalised_feed(spark, data_dir))
    return parsed_df.select("RowSeq", "OrderID", "OrderDate")


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year and month columns derived from each row's order date."""
    calendar_df = cleaning.add_calendar_columns(
        cleaning.parse_order_date(_read_normalised_feed(spark, data_dir))
    )
    return calendar_df.select("RowSeq", "OrderID", "Year", "Month", "YearMonth")


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's discount and shipping status, with defaults for missing values."""
    filled_df = cleaning.fill_defaults(_read_normalised_feed(spark, data_dir))
    return filled_df.select("RowSeq", "OrderID", "DiscountPct", "ShippingStatus")


def profit_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's net sales, profit and profit margin."""
    margin_df = cleaning.add_profit_margin(_read_normalised_feed(spark, data_dir))
    return margin_df.select(
        "RowSeq", "OrderID", "NetSales", "Profit", "ProfitMarginPct"
    )


def valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a positive quantity and non-negative revenue, including duplicates."""
    return cleaning.filter_valid_orders(_read_normalised_feed(spark, data_dir))


def price_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the five amount columns for the unpriced checkout orders."""
    priced_df = pricing.price_orders(read_table(spark, data_dir, "unpriced_orders"))
    return priced_df.select(
        "OrderID", "UnitPrice", "Quantity", "DiscountPct", *AMOUNT_COLUMNS
    )
