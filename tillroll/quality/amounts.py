"""Reconcile the amounts on clean orders with each other and with the price list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import to_cents, to_dollars
from tillroll.operators import pricing
from tillroll.operators.joins import Lookup
from tillroll.schema import AMOUNT_COLUMNS


def amount_reconciliation(
    orders: DataFrame, cost_ratio: float = pricing.COST_RATIO
) -> DataFrame:
    """Return a row per amount that differs from the value derived from the order's other fields.

    Amounts that are missing or depend on a missing input are not reported.
    """
    expected_amounts = {
        "GrossSales": pricing.gross_cents(),
        "DiscountAmount": pricing.discount_cents("GrossSales"),
        "NetSales": F.expr("GrossSales - DiscountAmount"),
        "COGS": pricing.cost_cents(cost_ratio),
        "Profit": F.expr("NetSales - COGS"),
    }
    stack_args = ", ".join(f"'{name}', {name}, Due{name}" for name in expected_amounts)
    return (
        orders.withColumns({name: to_cents(name) for name in AMOUNT_COLUMNS})
        .withColumns(
            {f"Due{name}": amount for name, amount in expected_amounts.items()}
        )
        .selectExpr(
            "OrderID",
            f"stack({len(expected_amounts)}, {stack_args}) as (AmountName, Given, Due)",
        )
        .filter("Given != Due")
        .select(
            "OrderID",
            "AmountName",
            to_dollars("Given").alias("Stated"),
            to_dollars("Due").alias("Expected"),
            to_dollars("Given - Due").alias("Difference"),
        )
    )


def list_price_check(orders: DataFrame, price_list: DataFrame) -> DataFrame:
    """Classify each product as listed, unlisted or unsold and report its price list mismatches.

    ``PriceGap_USD`` is the net amount charged above or below list price.
    """
    price_lookup = Lookup(
        price_list.selectExpr(
            "ProductName", "ProductCategory as ListCategory", "UnitPrice as ListPrice"
        ),
        "ProductName",
    )
    price_gap_cents = (to_cents("UnitPrice") - to_cents("ListPrice")) * F.col(
        "Quantity"
    )
    product_stats = (
        price_lookup.attach(orders.filter("ProductName is not null"), "left")
        .groupBy("ProductName")
        .agg(
            F.expr("count(*) as Orders"),
            F.expr("count_if(UnitPrice < ListPrice) as BelowList"),
            F.expr("count_if(UnitPrice > ListPrice) as AboveList"),
            F.expr("count_if(not ProductCategory <=> ListCategory) as WrongCategory"),
            (F.sum(price_gap_cents) / 100).alias("PriceGap_USD"),
        )
    )
    mismatch_columns = ("BelowList", "AboveList", "WrongCategory", "PriceGap_USD")
    return product_stats.join(price_lookup.table, "ProductName", "full").selectExpr(
        "ProductName",
        "if(ListPrice is null, 'unlisted', if(Orders is null, 'unsold', 'listed')) as Listing",
        "ListPrice",
        "nvl(Orders, 0) as Orders",
        *(
            f"if(ListPrice is null, null, nvl({name}, 0)) as {name}"
            for name in mismatch_columns
        ),
    )
