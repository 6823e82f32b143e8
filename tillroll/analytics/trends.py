"""Revenue trends over time. Orders with a null date are excluded.

Orders are pre-aggregated by day or month, so window sizes are bounded by the number of periods.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import to_day, to_month_index
from tillroll.functions.money import to_dollars, percent
from tillroll.operators.totals import revenue, totals


def aggregate_daily_totals(orders: DataFrame) -> DataFrame:
    """Return ``Orders`` and ``RevenueCents`` for each region and ``OrderDay`` with orders."""
    daily_totals = totals(
        orders, "CustomerRegion", to_day("OrderDate").alias("OrderDay")
    )
    dated = daily_totals.filter("OrderDay is not null")
    return dated.selectExpr(
        "CustomerRegion", "OrderDay", "RowCount as Orders", "RevenueCents"
    )


def _monthly_totals_with_lag(
    orders: DataFrame, lag_months: int, *keys: str
) -> DataFrame:
    """Return monthly totals with the revenue from ``lag_months`` earlier as ``EarlierCents``.

    The lagged value is null if that exact calendar month had no orders.
    """
    monthly_totals = totals(orders, *keys, "YearMonth").filter("YearMonth is not null")
    month_window = Window.partitionBy(*keys).orderBy(to_month_index("YearMonth"))
    lagged_revenue = F.sum("RevenueCents").over(
        month_window.rangeBetween(-lag_months, -lag_months)
    )
    return monthly_totals.withColumn("EarlierCents", lagged_revenue)


def monthly_growth(orders: DataFrame) -> DataFrame:
    """Return month-over-month revenue growth in chronological order."""
    return (
        _monthly_totals_with_lag(orders, 1)
        .select(
            "YearMonth",
            revenue().alias("MonthlyRevenue_USD"),
            to_dollars("EarlierCents").alias("PrevRevenue_USD"),
            percent("RevenueCents - EarlierCents", "EarlierCents").alias(
                "RevenueGrowth_Pct"
            ),
        )
        .orderBy("YearMonth")
    )


def region_year_over_year(orders: DataFrame) -> DataFrame:
    """Return monthly revenue per region with year-over-year growth and year-to-date totals."""
    ytd_window = Window.partitionBy(
        "CustomerRegion", F.expr("left(YearMonth, 4)")
    ).orderBy("YearMonth")
    return (
        _monthly_totals_with_lag(orders, 12, "CustomerRegion")
        .withColumn("YearCents", F.sum("RevenueCents").over(ytd_window))
        .select(
            "CustomerRegion",
            "YearMonth",
            revenue().alias("Revenue_USD"),
            to_dollars("EarlierCents").alias("PriorYearRevenue_USD"),
            percent("RevenueCents - EarlierCents", "EarlierCents").alias("Growth_Pct"),
            to_dollars("YearCents").alias("YearToDate_USD"),
        )
    )


def daily_order_velocity(
    orders: DataFrame, spans: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Return daily orders and revenue per region with rolling totals.

    Missing days between a region's first and last order are zero-filled. Each window length in
    ``spans`` adds rolling order and revenue totals over that many days, including the current day.
    """
    day_window = Window.partitionBy("CustomerRegion").orderBy("OrderDay")
    daily_totals = (
        aggregate_daily_totals(orders)
        .withColumn("NextDay", F.lead("OrderDay").over(day_window))
        .withColumn(
            "Gap",
            F.expr("explode(sequence(0, nvl(datediff(NextDay, OrderDay), 1) - 1))"),
        )
        .selectExpr(
            "CustomerRegion",
            "date_add(OrderDay, Gap) as OrderDay",
            "if(Gap = 0, Orders, 0) as Orders",
            "if(Gap = 0, RevenueCents, 0) as RevenueCents",
        )
    )
    rolling_cols = []
    for span in spans:
        frame = day_window.rowsBetween(1 - span, Window.currentRow)
        rolling_cols.append(F.sum("Orders").over(frame).alias(f"Orders{span}d"))
        rolling_cols.append(
            (F.sum("RevenueCents").over(frame) / 100).alias(f"Revenue{span}d_USD")
        )
    return daily_totals.select(
        "CustomerRegion",
        "OrderDay",
        "Orders",
        revenue().alias("Revenue_USD"),
        *rolling_cols,
    )
