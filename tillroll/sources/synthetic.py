"""Generate any number of reproducible sample orders for demos and load tests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import dates
from tillroll.functions.draws import random_choice, random_integer
from tillroll.operators.joins import Lookup
from tillroll.operators.pricing import price_orders
from tillroll.schema import ORDER_COLUMNS, PRODUCT_SCHEMA

# Value domains for sample orders. Ranges are inclusive; repeating a value increases its weight.
FIRST_ORDER_ID = 1001
FIRST_DAY = date(2025, 1, 1)
LAST_DAY = date(2025, 12, 31)
CUSTOMER_NUMBER_RANGE = (100, 999)
QUANTITY_RANGE = (1, 10)
CHOICES = {
    "CustomerRegion": (
        "North America",
        "Europe",
        "Asia-Pacific",
        "Latin America",
        "Middle East",
    ),
    "DiscountPct": (0.0, 0.05, 0.10, 0.15, 0.20),
    "PaymentMethod": ("Credit Card", "Bank Transfer", "PayPal", "Corporate Invoice"),
    "ShippingStatus": ("Delivered", "Delivered", "Delivered", "Shipped", "Processing"),
}

# Fictional products as (name, category, price), for users without their own price list.
DEMO_PRODUCTS = (
    ("Label Printer", "Technology", 139.0),
    ("Network Switch", "Technology", 329.0),
    ("Tablet", "Technology", 649.0),
    ("Paper, 10 Reams", "Office Supplies", 45.0),
    ("Stapler", "Office Supplies", 14.0),
    ("Whiteboard", "Office Supplies", 95.0),
    ("Bookcase", "Furniture", 210.0),
    ("Meeting Chair", "Furniture", 165.0),
    ("Reception Desk", "Furniture", 980.0),
)


def demo_price_list(spark: SparkSession) -> DataFrame:
    """Return a small price list for generating sample orders."""
    return spark.createDataFrame(DEMO_PRODUCTS, PRODUCT_SCHEMA)


def sample_orders(price_list: DataFrame, row_count: int, seed: int = 42) -> DataFrame:
    """Generate ``row_count`` priced orders, each for a random product within a random category.

    The output is deterministic for a given seed, regardless of partitioning.
    """
    if row_count < 0:
        raise ValueError("row_count cannot be negative.")
    categories, products = _index_price_list(price_list)
    if row_count and not categories.row_count:
        raise ValueError("The price list is empty.")

    def sample_int(field, low, high):
        return random_integer(seed, "OrderID", field, low, high)

    day_offset = sample_int("OrderDate", 0, (LAST_DAY - FIRST_DAY).days).cast("int")
    order_ids = price_list.sparkSession.range(
        FIRST_ORDER_ID, FIRST_ORDER_ID + row_count
    ).toDF("OrderID")
    base_orders = order_ids.withColumns(
        {
            "Day": F.date_add(F.lit(FIRST_DAY.isoformat()), day_offset),
            "CustomerID": F.concat(
                F.lit("CUST-"), sample_int("CustomerID", *CUSTOMER_NUMBER_RANGE)
            ),
            "Quantity": sample_int("Quantity", *QUANTITY_RANGE),
            "CategoryNo": sample_int(
                "ProductCategory", 1, max(categories.row_count, 1)
            ),
            **{
                name: random_choice(seed, "OrderID", name, choices)
                for name, choices in CHOICES.items()
            },
        }
    )
    orders_with_category = categories.attach(base_orders).withColumn(
        "ProductNo", sample_int("ProductName", 1, F.col("ProductCount"))
    )
    unpriced_orders = products.attach(orders_with_category).withColumns(
        {
            "OrderDate": dates.format_iso_date("Day"),
            "Year": F.year("Day"),
            "Month": dates.format_month("Day"),
        }
    )
    return price_orders(unpriced_orders).selectExpr(*ORDER_COLUMNS)


def _index_price_list(price_list: DataFrame) -> tuple[Lookup, Lookup]:
    """Build lookups of categories and of products within each category, both numbered from 1."""
    categories = price_list.groupBy("ProductCategory").agg(
        F.count("*").alias("ProductCount")
    )
    category_no = F.row_number().over(Window.orderBy("ProductCategory"))
    product_no = F.row_number().over(
        Window.partitionBy("ProductCategory").orderBy("ProductName")
    )
    products = price_list.select("ProductCategory", "ProductName", "UnitPrice")
    products = products.withColumn("ProductNo", product_no.cast("bigint"))
    return (
        Lookup(
            categories.withColumn("CategoryNo", category_no.cast("bigint")),
            "CategoryNo",
        ),
        Lookup(products, "ProductCategory", "ProductNo"),
    )
