"""Fulfilment reports: open order ageing, delivery lead times and return rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import to_day, format_year_month
from tillroll.functions.money import to_cents, to_dollars, mean, percent
from tillroll.operators import shipping
from tillroll.workspace import materialize_with_metrics

_AGE_BAND = """case when AgeDays is null then 'undated'
                    when AgeDays <= 7 then '0-7'
                    when AgeDays <= 30 then '8-30'
                    when AgeDays <= 90 then '31-90'
                    else '91+' end"""


def open_order_ageing(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the count and value of open orders by region, current status and age band.

    Age is relative to the latest order day across all orders, open or not.
    """
    status = F.col("ShippingStatus")
    per_day = (
        shipping.with_current_status(orders, updates)
        .groupBy(
            "CustomerRegion",
            F.when(status.isin(*shipping.OPEN_STATUSES), status).alias(
                "ShippingStatus"
            ),
            F.unix_date(to_day("OrderDate")).alias("Day"),
        )
        .agg(F.count("*").alias("Orders"), F.sum(to_cents("NetSales")).alias("Cents"))
    )
    daily_totals, metrics = materialize_with_metrics(
        per_day, today=F.expr("nvl(max(Day), 0)")
    )
    return (
        daily_totals.filter("ShippingStatus is not null")
        .withColumn("AgeDays", metrics["today"] - F.col("Day"))
        .groupBy("CustomerRegion", "ShippingStatus", F.expr(_AGE_BAND).alias("AgeBand"))
        .agg(
            F.sum("Orders").alias("Orders"),
            to_dollars("sum(Cents)").alias("Revenue_USD"),
            F.max("AgeDays").alias("OldestDays"),
        )
    )


def delivery_lead_times(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute mean, median and 90th percentile days from order to delivery, by region and month.

    The percentiles are exact, derived from a histogram of order counts by lead time in days.
    """
    order_details = orders.select("OrderID", "CustomerRegion", "OrderDate")
    lead_days = F.datediff(to_day("DeliveredAt"), to_day("OrderDate"))
    histogram = (
        shipping.first_deliveries(order_details, shipping.delivery_scans(updates))
        .groupBy(
            "CustomerRegion",
            format_year_month("OrderDate").alias("YearMonth"),
            lead_days.alias("Days"),
        )
        .agg(F.count("*").alias("Orders"))
    )
    region_month_window = Window.partitionBy("CustomerRegion", "YearMonth")
    return (
        histogram.withColumns(
            {
                "DeliveredOrders": F.sum("Orders").over(region_month_window),
                "Through": F.sum("Orders").over(region_month_window.orderBy("Days")),
            }
        )
        .groupBy("CustomerRegion", "YearMonth", "DeliveredOrders")
        .agg(
            mean("sum(Days * Orders) * 100", "DeliveredOrders").alias("AvgDays"),
            F.expr(
                "min(Days) filter (where 2 * Through >= DeliveredOrders) as MedianDays"
            ),
            F.expr(
                "min(Days) filter (where 10 * Through >= 9 * DeliveredOrders) as P90Days"
            ),
        )
    )


def return_rates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the return rate and revenue net of returns for each category's completed orders.

    An order is completed when its current status is ``Delivered`` or ``Returned``, so open orders
    do not lower the rate.
    """
    is_returned = F.col("ShippingStatus") == "Returned"
    return (
        shipping.with_current_status(orders, updates)
        .filter("ShippingStatus in ('Delivered', 'Returned')")
        .groupBy("ProductCategory")
        .agg(
            F.count("*").alias("CompletedOrders"),
            F.count_if(is_returned).alias("ReturnedOrders"),
            F.sum(to_cents("NetSales")).alias("Cents"),
            F.sum(F.when(is_returned, to_cents("NetSales")).otherwise(0)).alias(
                "ReturnedCents"
            ),
        )
        .select(
            "ProductCategory",
            "CompletedOrders",
            "ReturnedOrders",
            percent("ReturnedOrders", "CompletedOrders").alias("Return_Pct"),
            to_dollars("ReturnedCents").alias("ReturnedRevenue_USD"),
            to_dollars("Cents - ReturnedCents").alias("KeptRevenue_USD"),
        )
    )
