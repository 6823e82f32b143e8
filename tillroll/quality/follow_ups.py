"""Validate shipping status messages and measure the revenue impact of order corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import format_year_month
from tillroll.functions.money import to_cents, to_dollars
from tillroll.operators.cleaning import dedupe_orders, parse_order_date
from tillroll.operators.corrections import latest_versions
from tillroll.operators.joins import salted_join
from tillroll.operators.shipping import KNOWN_STATUSES
from tillroll.workspace import materialize

# Classifies a correction's effect on an order's revenue. The first matching condition applies.
_CORRECTION_EFFECT_SQL = """case when Live is null then 'Unchanged'
                  when not Live then 'Cancelled'
                  when OldCents is null then 'Added'
                  when OldMonth <=> NewMonth then 'Restated'
                  else 'Moved' end"""


def status_message_audit(raw_orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Count status ``Messages`` and duplicates (``Repeats``) per arrival month and ``Finding``.

    Each message gets the first matching finding: ``incomplete``, ``unknown_status``,
    ``unknown_order``, ``before_order``, ``after_receipt`` (clock skew) or ``sound`` (valid).
    It is counted in the month it was first received.
    """
    deduped_messages = materialize(
        updates.groupBy("UpdateID", "OrderID", "ShippingStatus", "StatusAt").agg(
            F.min("ReceivedAt").alias("ReceivedAt"), F.count("*").alias("Copies")
        )
    )
    orders = parse_order_date(dedupe_orders(raw_orders)).select(
        "OrderID", "RowSeq", "OrderDate"
    )
    is_incomplete_sql = (
        "OrderID is null or StatusAt is null or nvl(ShippingStatus, '') = ''"
    )
    finding = (
        F.when(F.expr(is_incomplete_sql), "incomplete")
        .when(~F.col("ShippingStatus").isin(*KNOWN_STATUSES), "unknown_status")
        .when(F.isnull("RowSeq"), "unknown_order")
        .when(F.expr("StatusAt < OrderDate"), "before_order")
        .when(F.expr("StatusAt > ReceivedAt"), "after_receipt")
        .otherwise("sound")
    )
    return (
        salted_join(deduped_messages, orders, ["OrderID"], "left")
        .groupBy(
            format_year_month("ReceivedAt").alias("ArrivalMonth"),
            finding.alias("Finding"),
        )
        .agg(F.count("*").alias("Messages"), F.expr("sum(Copies - 1) as Repeats"))
    )


def correction_impact(orders: DataFrame, corrections: DataFrame) -> DataFrame:
    """Reconcile each month's clean revenue before and after merging ``corrections``.

    The four signed adjustments cover orders cancelled or invalidated, restated within the month,
    moved between months, and added. Adding them to ``Before_USD`` gives ``After_USD``.
    """
    original_orders = orders.select(
        "OrderID",
        F.col("YearMonth").alias("OldMonth"),
        to_cents("NetSales").alias("OldCents"),
    )
    latest_corrections = latest_versions(corrections).select(
        "OrderID",
        "Live",
        F.col("YearMonth").alias("NewMonth"),
        F.when(F.col("Live"), to_cents("NetSales")).alias("NewCents"),
    )
    # Reverse a corrected order's revenue in its old month and book the new amount in its new month.
    entries_sql = """stack(2, OldMonth, OldCents, if(Live is null, 0L, -OldCents),
                          NewMonth, 0L, NewCents) as (YearMonth, Before, Change)"""
    adjustments = [
        to_dollars(f"sum(if(Effect = '{effect}', Change, 0))").alias(f"{effect}_USD")
        for effect in ("Cancelled", "Restated", "Moved", "Added")
    ]
    return (
        original_orders.join(latest_corrections, "OrderID", "full")
        .selectExpr(f"{_CORRECTION_EFFECT_SQL} as Effect", entries_sql)
        .filter("Change is not null")
        .groupBy("YearMonth")
        .agg(
            to_dollars("sum(Before)").alias("Before_USD"),
            *adjustments,
            to_dollars("sum(Before + Change)").alias("After_USD"),
        )
    )
