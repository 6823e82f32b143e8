"""Calculate order amounts from unit price, quantity and discount."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame

from tillroll.functions.money import to_dollars, rounded_product

# Cost of goods as a share of the list price.
COST_RATIO = 0.60

_UNIT_PRICE_SQL = "nanvl(UnitPrice, null)"


def gross_cents() -> Column:
    """Return gross sales in cents: unit price times quantity."""
    return rounded_product("Quantity * 100L", _UNIT_PRICE_SQL)


def cost_cents(cost_ratio: float = COST_RATIO) -> Column:
    """Return cost in cents: unit price times quantity times ``cost_ratio``, rounded once."""
    ratio = Fraction(str(cost_ratio)) * 100
    return rounded_product(
        f"Quantity * {ratio.numerator}L", _UNIT_PRICE_SQL, ratio.denominator
    )


def discount_cents(gross_sql: str) -> Column:
    """Return the discount on ``gross_sql``, both in cents. A missing discount counts as zero."""
    return rounded_product(gross_sql, "nvl(nanvl(DiscountPct, null), 0)")


def price_orders(orders: DataFrame, cost_ratio: float = COST_RATIO) -> DataFrame:
    """Add the gross sales, discount, net sales, cost and profit columns.

    Each amount is rounded to cents (half away from zero) before it is used in the next, so all
    five reconcile. They are all null if the price or quantity is missing.
    """
    return (
        orders.withColumns({"_Gross": gross_cents(), "_Cost": cost_cents(cost_ratio)})
        .withColumn("_Discount", discount_cents("_Gross"))
        .withColumns(
            {
                "GrossSales": to_dollars("_Gross"),
                "DiscountAmount": to_dollars("_Discount"),
                "NetSales": to_dollars("_Gross - _Discount"),
                "COGS": to_dollars("_Cost"),
                "Profit": to_dollars("_Gross - _Discount - _Cost"),
            }
        )
        .drop("_Gross", "_Cost", "_Discount")
    )
