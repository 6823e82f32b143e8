"""Customer value and retention reports. Orders with a null ``CustomerID`` are excluded.

Orders can be heavily skewed towards one customer, and the customer count grows with the data, so
no query here sorts all of a customer's orders, or all customers, in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import to_day, to_month_index
from tillroll.functions.money import to_cents, to_dollars, percent
from tillroll.operators.ordered import apply_range_partitioned_window
from tillroll.operators.percentiles import exact_percentiles
from tillroll.operators.totals import revenue, totals
from tillroll.workspace import materialize_with_metrics

_QUINTILE_EDGES = (20, 40, 60, 80)

# The SQL expression that each score ranks by; higher values are better.
_RFM_SCORE_INPUTS = {
    "RecencyScore": "-bigint(RecencyDays)",
    "FrequencyScore": "Orders",
    "MonetaryScore": "RevenueCents",
}


def filter_dated_customer_orders(orders: DataFrame) -> DataFrame:
    """Return orders with a non-null ``CustomerID`` and ``OrderDate``."""
    return orders.filter("CustomerID is not null and OrderDate is not null")


def summarise_customer_activity(orders: DataFrame) -> DataFrame:
    """Compute each customer's first and last order day, order count, revenue in cents and recency.

    ``RecencyDays`` is relative to the latest order of any customer. The result is materialized.
    """
    per_customer = (
        filter_dated_customer_orders(orders)
        .groupBy("CustomerID")
        .agg(
            F.min(to_day("OrderDate")).alias("FirstOrderDay"),
            F.max(to_day("OrderDate")).alias("LastOrderDay"),
            F.count("*").alias("Orders"),
            F.sum(to_cents("NetSales")).alias("RevenueCents"),
        )
    )
    customers, metrics = materialize_with_metrics(
        per_customer, latest=F.expr("nvl(max(unix_date(LastOrderDay)), 0)")
    )
    return customers.withColumn(
        "RecencyDays", metrics["latest"] - F.unix_date("LastOrderDay")
    )


def customer_rfm_scores(orders: DataFrame) -> DataFrame:
    """Score each customer's recency, frequency and monetary value (RFM) by quintile, from 1 to 5.

    A score increases by one for every full 20% of customers with a strictly worse value, so ties
    get the same score. This equals one point per quintile boundary the value exceeds, so twelve
    thresholds determine all scores and no global ranking of customers is needed.
    """
    customers = summarise_customer_activity(orders)
    score_inputs = customers.selectExpr(
        *(f"{expr} as {name}" for name, expr in _RFM_SCORE_INPUTS.items())
    )
    unpivoted = score_inputs.unpivot([], list(_RFM_SCORE_INPUTS), "Score", "Value")
    percentile_rows = exact_percentiles(
        unpivoted, ["Score"], "Value", _QUINTILE_EDGES
    ).collect()
    edges = {
        row.Score: [row[f"P{edge}"] for edge in _QUINTILE_EDGES]
        for row in percentile_rows
    }

    def build_score_column(name):
        points = [
            (F.expr(_RFM_SCORE_INPUTS[name]) > edge).cast("int")
            for edge in edges.get(name, [])
        ]
        return sum(points, F.lit(1)).alias(name)

    return customers.select(
        "CustomerID",
        "FirstOrderDay",
        "LastOrderDay",
        "RecencyDays",
        "Orders",
        revenue().alias("Revenue_USD"),
        *map(build_score_column, _RFM_SCORE_INPUTS),
    )


def customer_order_sequence(orders: DataFrame) -> DataFrame:
    """Number each customer's orders, adding days since the previous order and running revenue."""
    history = filter_dated_customer_orders(orders).select(
        "OrderID", "CustomerID", "OrderDate", to_cents("NetSales").alias("Cents")
    )
    sequenced = apply_range_partitioned_window(
        history,
        keys=["CustomerID"],
        order=["OrderDate", F.asc_nulls_last("OrderID")],
        number="OrderNumber",
        running={"SpentCents": "Cents"},
        previous={"PreviousDate": "OrderDate"},
    )
    return sequenced.select(
        "OrderID",
        "CustomerID",
        "OrderDate",
        "OrderNumber",
        F.datediff(to_day("OrderDate"), to_day("PreviousDate")).alias(
            "DaysSincePrevious"
        ),
        to_dollars("SpentCents").alias("RunningRevenue_USD"),
    )


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first order month."""
    monthly_totals = totals(
        filter_dated_customer_orders(orders), "CustomerID", "YearMonth"
    )
    months_elapsed = to_month_index("YearMonth") - to_month_index("CohortMonth")
    return (
        monthly_totals.withColumn(
            "CohortMonth", F.min("YearMonth").over(Window.partitionBy("CustomerID"))
        )
        .groupBy("CohortMonth", months_elapsed.alias("MonthsSince"))
        .agg(
            F.count("*").alias("ActiveCustomers"),
            F.sum("RevenueCents").alias("RevenueCents"),
        )
        .withColumn(
            "CohortSize",
            F.max("ActiveCustomers").over(Window.partitionBy("CohortMonth")),
        )
        .select(
            "CohortMonth",
            "MonthsSince",
            "CohortSize",
            "ActiveCustomers",
            percent("ActiveCustomers", "CohortSize").alias("Retention_Pct"),
            revenue().alias("Revenue_USD"),
        )
    )


def customer_revenue_deciles(orders: DataFrame) -> DataFrame:
    """Aggregate revenue by customer decile, with the highest-revenue customers in decile 1."""
    customer_totals = totals(orders.filter("CustomerID is not null"), "CustomerID")
    ranked = apply_range_partitioned_window(
        customer_totals.select("CustomerID", "RevenueCents"),
        keys=[],
        order=[F.desc("RevenueCents"), "CustomerID"],
        number="Rank",
        running={"ThroughCents": "RevenueCents"},
    )
    grand_totals = ranked.selectExpr(
        "struct(count(*) as Customers, sum(RevenueCents) as Cents)"
    )
    return (
        ranked.withColumn("Overall", grand_totals.scalar())
        .groupBy(
            F.expr("int(1 + 10 * (Rank - 1) div Overall.Customers)").alias("Decile")
        )
        .agg(
            F.count("*").alias("Customers"),
            to_dollars("sum(RevenueCents)").alias("Revenue_USD"),
            to_dollars("min(RevenueCents)").alias("MinRevenue_USD"),
            percent("max(ThroughCents)", "max(Overall.Cents)").alias(
                "CumulativeShare_Pct"
            ),
        )
    )
