"""Measure the drift in monthly totals caused by rounding each order to cents."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import format_year_month
from tillroll.functions.money import (
    FACTOR_SCALE,
    to_cents,
    to_dollars,
    scaled_factor_sql,
    rounded_quotient_sql,
)
from tillroll.operators.cleaning import parse_order_date, filter_valid_orders
from tillroll.operators.pricing import COST_RATIO, price_orders


def compute_rounding_drift(
    unpriced_orders: DataFrame, cost_ratio: float = COST_RATIO
) -> DataFrame:
    """Compare monthly revenue and profit, rounded only after summing, with the booked totals.

    Booked totals sum orders individually rounded to cents, and drift is the resulting difference.
    Rows are deduplicated and invalid orders are excluded. Prices must be in whole cents.

    Orders are pre-aggregated by discount, so the high-precision arithmetic runs on few rows.
    """
    pricing_inputs = unpriced_orders.select(
        "OrderID", "OrderDate", "UnitPrice", "Quantity", "DiscountPct"
    )
    priced_orders = filter_valid_orders(
        price_orders(parse_order_date(pricing_inputs.distinct()), cost_ratio)
    )
    totals_by_discount = priced_orders.groupBy(
        format_year_month("OrderDate").alias("YearMonth"), "DiscountPct"
    ).agg(
        F.count("*").alias("Orders"),
        *(
            F.sum(to_cents(name)).alias(name)
            for name in ("GrossSales", "NetSales", "Profit")
        ),
    )

    def build_exact_total_sql(share_of_gross: Fraction) -> str:
        discount_sql = scaled_factor_sql("nvl(nanvl(DiscountPct, null), 0)")
        net_factor_sql = f"{int(share_of_gross * FACTOR_SCALE)} - {discount_sql}"
        return rounded_quotient_sql(
            f"sum(GrossSales * ({net_factor_sql}))", str(FACTOR_SCALE)
        )

    monthly_totals = totals_by_discount.groupBy("YearMonth").agg(
        *(F.sum(name).alias(name) for name in ("Orders", "NetSales", "Profit")),
        F.expr(build_exact_total_sql(Fraction(1))).alias("ExactRevenue"),
        F.expr(build_exact_total_sql(1 - Fraction(str(cost_ratio)))).alias(
            "ExactProfit"
        ),
    )
    return monthly_totals.select(
        "YearMonth",
        "Orders",
        to_dollars("ExactRevenue").alias("Revenue_USD"),
        to_dollars("ExactProfit").alias("Profit_USD"),
        to_dollars("NetSales").alias("BookedRevenue_USD"),
        to_dollars("Profit").alias("BookedProfit_USD"),
        to_dollars("NetSales - ExactRevenue").alias("RevenueDrift_USD"),
        to_dollars("Profit - ExactProfit").alias("ProfitDrift_USD"),
    )
