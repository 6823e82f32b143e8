"""Standard sales reports.

Each report accepts clean orders, or totals pre-aggregated at the report's grain or finer. Grouping
keys are compared exactly, and nulls form a separate group that sorts last. For sub-cent amounts,
set ``places`` to their decimal scale: they are summed unrounded and only the results are rounded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import percent
from tillroll.operators import totals as measure
from tillroll.operators.totals import summed_totals, totals

DASHBOARD_SLICES = {
    "ByRegion": "CustomerRegion",
    "ByCategory": "ProductCategory",
    "ByMonth": "YearMonth",
}


def regional_measures() -> list[Column]:
    """Return the regional report's measures as expressions over per-region totals."""
    return [
        measure.order_count().alias("TotalOrders"),
        measure.units().alias("TotalUnitsSold"),
        measure.revenue().alias("TotalRevenue_USD"),
        measure.profit().alias("TotalProfit_USD"),
        measure.average_margin().alias("AvgProfitMargin_Pct"),
    ]


def regional_sales(orders: DataFrame, places: int = 2) -> DataFrame:
    """Return orders, units, revenue, profit and average margin per region.

    Rows are sorted by revenue, descending.
    """
    return (
        totals(orders, "CustomerRegion", places=places)
        .select("CustomerRegion", *regional_measures())
        .orderBy(F.desc("TotalRevenue_USD"), F.asc_nulls_last("CustomerRegion"))
    )


def category_profitability(orders: DataFrame, places: int = 2) -> DataFrame:
    """Return distinct orders, units, revenue, average order value and profit per category.

    Rows are sorted by revenue, descending.
    """
    return (
        totals(orders, "ProductCategory", distinct_ids=True, places=places)
        .select(
            "ProductCategory",
            measure.order_count().alias("TotalOrders"),
            measure.units().alias("UnitsSold"),
            measure.revenue().alias("CategoryRevenue_USD"),
            measure.average_order_value().alias("AvgOrderValue_USD"),
            measure.profit().alias("TotalProfit_USD"),
        )
        .orderBy(F.desc("CategoryRevenue_USD"), F.asc_nulls_last("ProductCategory"))
    )


def category_summary(orders: DataFrame, places: int = 2) -> DataFrame:
    """Return the category profitability report without units."""
    return category_profitability(orders, places).drop("UnitsSold")


def category_contribution(orders: DataFrame, places: int = 2) -> DataFrame:
    """Return each category's revenue and percentage of the total (null if the total is zero)."""
    category_totals = totals(orders, "ProductCategory", places=places)
    category_revenue = category_totals.select("ProductCategory", "RevenueCents")
    total_revenue = category_revenue.select(F.sum("RevenueCents")).scalar()
    return category_revenue.withColumn("AllCents", total_revenue).select(
        "ProductCategory",
        measure.revenue().alias("CategoryRevenue_USD"),
        percent("RevenueCents", "AllCents").alias("RevenueShare_Pct"),
    )


def payment_shipping(orders: DataFrame, places: int = 2) -> DataFrame:
    """Return orders and revenue by payment method and shipping status.

    Rows are sorted by payment method, then by descending order count.
    """
    return (
        totals(orders, "PaymentMethod", "ShippingStatus", places=places)
        .select(
            "PaymentMethod",
            "ShippingStatus",
            measure.order_count().alias("OrderCount"),
            measure.revenue().alias("NetRevenue_USD"),
        )
        .orderBy(
            F.asc_nulls_last("PaymentMethod"),
            F.desc("OrderCount"),
            F.asc_nulls_last("ShippingStatus"),
        )
    )


def payment_shipping_head(
    orders: DataFrame, lines: int = 10, places: int = 2
) -> DataFrame:
    """Return the first ``lines`` rows of the payment and shipping report, across all methods."""
    return payment_shipping(orders, places).limit(lines)


def monthly_trend(orders: DataFrame, places: int = 2) -> DataFrame:
    """Return orders, units, revenue, profit and average margin per month, null month last."""
    return (
        totals(orders, "YearMonth", places=places)
        .select(
            "YearMonth",
            measure.order_count().alias("MonthlyOrders"),
            measure.units().alias("TotalUnits"),
            measure.revenue().alias("MonthlyRevenue_USD"),
            measure.profit().alias("MonthlyProfit_USD"),
            measure.average_margin().alias("AvgMarginPct"),
        )
        .orderBy(F.asc_nulls_last("YearMonth"))
    )


def monthly_summary(orders: DataFrame, places: int = 2) -> DataFrame:
    """Return the monthly trend report without units and margin."""
    return monthly_trend(orders, places).drop("TotalUnits", "AvgMarginPct")


def sales_totals(orders: DataFrame, places: int = 2) -> DataFrame:
    """Return one row of control totals: row count and revenue, including rows with a null ID."""
    return totals(orders, places=places).select(
        measure.row_count().alias("TotalOrders"),
        measure.revenue().alias("TotalRevenue_USD"),
    )


def _kpi_measures() -> list[Column]:
    return [
        measure.order_count().alias("TotalOrders"),
        measure.units().alias("TotalUnitsSold"),
        measure.revenue().alias("TotalRevenue_USD"),
        measure.profit().alias("TotalProfit_USD"),
        measure.average_order_value().alias("AvgOrderValue_USD"),
        measure.average_margin().alias("AvgProfitMargin_Pct"),
    ]


def kpi_summary(orders: DataFrame, places: int = 2) -> DataFrame:
    """Return the overall KPIs as a single row."""
    return totals(orders, places=places).select(*_kpi_measures())


def dashboard_cube(orders: DataFrame, places: int = 2) -> DataFrame:
    """Return a cube of KPIs over region, category and month.

    The ``By...`` flags distinguish subtotals from groups with a null dimension value. The cube is
    built on pre-aggregated totals, so it expands a few thousand rows rather than every order.
    """
    dimensions = list(DASHBOARD_SLICES.values())
    flags = [
        (F.grouping(dim) == 0).alias(flag) for flag, dim in DASHBOARD_SLICES.items()
    ]
    cube = (
        totals(orders, *dimensions, places=places)
        .cube(*dimensions)
        .agg(*flags, *summed_totals())
    )
    return cube.select(*DASHBOARD_SLICES, *dimensions, *_kpi_measures())
