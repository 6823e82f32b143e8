"""Checks for missing and late-arriving orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import to_day
from tillroll.functions.money import to_cents, to_dollars, percent
from tillroll.operators.ordered import apply_range_partitioned_window
from tillroll.operators.totals import revenue, totals


def order_id_gaps(raw_orders: DataFrame) -> DataFrame:
    """Return each range of missing order IDs between the lowest and highest IDs received.

    IDs are packed into 64-bit bitmaps before the shuffle, so only the bitmaps need sorting.
    """
    bitmaps = (
        raw_orders.filter("OrderID is not null")
        .groupBy(F.expr("OrderID & -64").alias("Base"))
        .agg(
            F.expr("bit_or(1L << int(OrderID & 63)) as Bits"),
            F.expr("max(OrderID) as Last"),
        )
    )
    with_previous_id = apply_range_partitioned_window(
        bitmaps, keys=[], order=["Base"], previous={"Before": "Last"}
    )
    set_bits_sql = "filter(sequence(0, 63), bit -> bit_get(Bits, bit) = 1)"
    return (
        with_previous_id.filter("Bits != -1 or Before + 1 < Base")
        .selectExpr("Before", f"transform({set_bits_sql}, bit -> Base + bit) as Ids")
        .selectExpr(
            "inline(arrays_zip(array_prepend(Ids, Before), Ids)) as (Low, High)"
        )
        .filter("Low < High and Low + 1 < High")
        .selectExpr(
            "Low + 1 as GapStart", "High - 1 as GapEnd", "High - 1 - Low as MissingIDs"
        )
    )


def arrival_delay_report(orders: DataFrame) -> DataFrame:
    """Aggregate orders by region and days of delay, with the cumulative percentage received.

    ``orders`` must be clean orders that still have ``ReceivedAt``. Undated orders are excluded.
    """
    delay_days = F.datediff(to_day("ReceivedAt"), to_day("OrderDate")).alias(
        "DelayDays"
    )
    region_window = Window.partitionBy("CustomerRegion")
    return (
        totals(orders, "CustomerRegion", delay_days)
        .filter("DelayDays is not null")
        .withColumns(
            {
                "Arrived": F.sum("RowCount").over(region_window.orderBy("DelayDays")),
                "Expected": F.sum("RowCount").over(region_window),
            }
        )
        .select(
            "CustomerRegion",
            "DelayDays",
            F.col("RowCount").alias("Orders"),
            revenue().alias("Revenue_USD"),
            percent("Arrived", "Expected").alias("Arrived_Pct"),
        )
    )


def month_close_restatement(orders: DataFrame, close_day: int = 4) -> DataFrame:
    """Return each month's totals at close and the amounts added by late-arriving orders.

    A month closes at the start of ``close_day`` of the next month. ``orders`` must be clean orders
    that still have ``ReceivedAt``. Undated orders are excluded.
    """
    close_date = F.date_add(F.last_day(to_day("OrderDate")), close_day)
    return (
        orders.filter("OrderDate is not null")
        .withColumns(
            {
                "IsLate": to_day("ReceivedAt") >= close_date,
                "Cents": to_cents("NetSales"),
            }
        )
        .groupBy("YearMonth")
        .agg(
            F.expr("count_if(not IsLate) as OrdersAtClose"),
            to_dollars("sum(if(IsLate, 0, Cents))").alias("RevenueAtClose_USD"),
            F.expr("count_if(IsLate) as LateOrders"),
            to_dollars("sum(if(IsLate, Cents, 0))").alias("LateRevenue_USD"),
            to_dollars("sum(Cents)").alias("FinalRevenue_USD"),
        )
    )
