"""Additive totals of clean orders and the report measures derived from them.

Totals use exact arithmetic, so they can be summed in any order, rolled up to a coarser grain,
or persisted and updated incrementally, and still match a full recomputation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import money

# Input and output columns of the totals aggregation.
TOTALS_INPUT_COLUMNS = ("OrderID", "Quantity", "NetSales", "Profit", "ProfitMarginPct")
TOTALS_COLUMNS = (
    "RowCount",
    "IdCount",
    "UnitCount",
    "RevenueCents",
    "ProfitCents",
    "ProfitCount",
    "MarginHundredths",
    "MarginCount",
)


def summed_totals() -> list[Column]:
    """Return aggregate expressions that roll up existing totals."""
    return [F.expr(f"sum({name}) as {name}") for name in TOTALS_COLUMNS]


def totals(
    rows: DataFrame, *keys: str | Column, distinct_ids: bool = False, places: int = 2
) -> DataFrame:
    """Aggregate clean orders, or finer-grained totals, into totals per group.

    Spark prunes the input columns of totals that are unused downstream. ``distinct_ids`` counts
    each ``OrderID`` once per group. Amounts are summed with ``places`` decimal places: above two,
    the totals retain fractional cents and only the derived measures are rounded.
    """
    if set(TOTALS_COLUMNS) <= set(rows.columns):
        return rows.groupBy(*keys).agg(*summed_totals())
    return rows.groupBy(*keys).agg(*order_totals(distinct_ids, places))


def order_totals(distinct_ids: bool = False, places: int = 2) -> list[Column]:
    """Return aggregate expressions that compute totals from clean orders."""
    count_ids = F.count_distinct if distinct_ids else F.count
    return [
        F.count("*").alias("RowCount"),
        count_ids("OrderID").alias("IdCount"),
        F.sum("Quantity").alias("UnitCount"),
        F.sum(money.to_cents("NetSales", places)).alias("RevenueCents"),
        F.sum(money.to_cents("Profit", places)).alias("ProfitCents"),
        F.count("Profit").alias("ProfitCount"),
        F.sum(money.to_cents("ProfitMarginPct")).alias("MarginHundredths"),
        F.count("ProfitMarginPct").alias("MarginCount"),
    ]


def order_count() -> Column:
    """Return the number of orders with a non-null ID."""
    return F.expr("nvl(IdCount, 0)")


def row_count() -> Column:
    """Return the number of orders, including those with a null ID."""
    return F.expr("nvl(RowCount, 0)")


def units() -> Column:
    """Return the number of units sold."""
    return F.expr("UnitCount")


def revenue() -> Column:
    """Return net sales in dollars."""
    return money.to_dollars("round(RevenueCents)")


def profit() -> Column:
    """Return profit in dollars, or null if no order has a profit value."""
    return money.to_dollars("if(ProfitCount > 0, round(ProfitCents), null)")


def average_order_value() -> Column:
    """Return mean net sales per order."""
    return money.mean("RevenueCents", "RowCount")


def average_margin() -> Column:
    """Return the unweighted mean of per-order margins, not total profit over total revenue."""
    return money.mean("MarginHundredths", "MarginCount")
