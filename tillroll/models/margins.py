"""Product and customer effects on margin, and the effect of discounts on order size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import to_cents
from tillroll.operators.joins import Lookup
from tillroll.settings import ROWS_PER_SALT
from tillroll.workspace import materialize, materialize_with_metrics


def margin_effects(orders: DataFrame, sweeps: int = 10) -> DataFrame:
    """Estimate product and customer margins, each adjusted for the other's effect.

    Margin is modelled as the overall mean plus a product effect plus a customer effect. Each
    backfitting sweep fits the products and then the customers. Sweeps run on one row per customer
    and product, partitioned by customer, so only the per-product sums are shuffled. Skewed
    customers with too many rows for one task stay distributed and use partial aggregation instead.
    """
    if sweeps < 1:
        raise ValueError("At least one sweep is needed.")
    pair_totals, metrics = materialize_with_metrics(
        orders.dropna(subset=["CustomerID", "ProductName", "ProfitMarginPct"])
        .groupBy("CustomerID", "ProductName")
        .agg(
            F.count("*").alias("Orders"),
            F.sum(to_cents("ProfitMarginPct")).alias("Hundredths"),
        ),
        mean=F.expr("nvl(sum(Hundredths) / sum(Orders) / 100, 0)"),
    )
    product_margins = _fit_product_margins(pair_totals, sweeps)
    by_product = product_margins.table.selectExpr(
        "'product' as Factor",
        "ProductName as Label",
        "ProductOrders as Orders",
        "ProductMargin as Margin",
    )
    by_customer = (
        product_margins.attach(pair_totals)
        .groupBy(F.lit("customer").alias("Factor"), F.col("CustomerID").alias("Label"))
        .agg(
            F.sum("Orders").alias("Orders"),
            (metrics["mean"] + _sum_residuals("ProductMargin") / F.sum("Orders")).alias(
                "Margin"
            ),
        )
    )
    return by_product.unionByName(by_customer).selectExpr(
        "Factor", "Label", "Orders", "round(Margin, 8) as AdjustedMargin_Pct"
    )


def _sum_residuals(effect_col: str) -> Column:
    """Sum the margins after subtracting the per-order effect in ``effect_col``."""
    return F.sum(F.col("Hundredths") / 100 - F.col("Orders") * F.col(effect_col))


def _fit_product_margins(pair_totals: DataFrame, sweeps: int) -> Lookup:
    """Return each product's ``ProductMargin`` after the last sweep, including the overall mean."""
    window = Window.partitionBy("CustomerID")
    customer_effect = _sum_residuals("ProductMargin").over(window) / F.sum(
        "Orders"
    ).over(window)
    regular, skewed = _split_skewed_customers(pair_totals)
    by_customer = (
        regular.repartition("CustomerID").sortWithinPartitions("CustomerID").persist()
    )
    try:
        adjusted = pair_totals.withColumn("CustomerEffect", F.lit(0.0))
        for _ in range(sweeps):
            margins = adjusted.groupBy("ProductName").agg(
                F.sum("Orders").alias("ProductOrders"),
                (_sum_residuals("CustomerEffect") / F.sum("Orders")).alias(
                    "ProductMargin"
                ),
            )
            product_margins = Lookup(margins, "ProductName")
            adjusted = product_margins.attach(by_customer).withColumn(
                "CustomerEffect", customer_effect
            )
            if skewed is not None:
                adjusted = adjusted.unionByName(
                    _join_aggregated_customer_effect(product_margins.attach(skewed))
                )
        return product_margins
    finally:
        by_customer.unpersist()


def _split_skewed_customers(
    pair_totals: DataFrame,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of customers that fit in one task, and those of skewed customers or None."""
    is_skewed = F.col("count") > ROWS_PER_SALT.value(pair_totals.sparkSession)
    row_counts = pair_totals.groupBy("CustomerID").count()
    skewed_keys = Lookup(
        row_counts.filter(is_skewed), "CustomerID", rows_per_key="count"
    )
    if not skewed_keys.row_count:
        return pair_totals, None
    flagged = materialize(skewed_keys.attach(pair_totals, "left"))
    return flagged.filter("count is null").drop("count"), flagged.filter(
        is_skewed
    ).drop("count")


def _join_aggregated_customer_effect(pair_totals: DataFrame) -> DataFrame:
    effects = pair_totals.groupBy("CustomerID").agg(
        (_sum_residuals("ProductMargin") / F.sum("Orders")).alias("CustomerEffect"),
        F.count("*").alias("Cells"),
    )
    return (
        Lookup(effects, "CustomerID", rows_per_key="Cells")
        .attach(pair_totals)
        .drop("Cells")
    )


def discount_response_fit(orders: DataFrame) -> DataFrame:
    """Fit a least-squares line of quantity on discount per category, for discounts under 100%.

    A category with a single discount level has null coefficients. One with a constant quantity has
    a zero slope and a null ``RSquared``.
    """
    discount_varies = "min(DiscountPct) < max(DiscountPct)"
    quantity_varies = "min(Quantity) < max(Quantity)"

    def build_regression_stat(statistic, condition):
        return F.expr(
            f"if({condition}, round(regr_{statistic}(Quantity, DiscountPct), 10), null)"
        )

    return (
        orders.filter("DiscountPct >= 0 and DiscountPct < 1")
        .groupBy("ProductCategory")
        .agg(
            F.count("*").alias("Orders"),
            build_regression_stat("intercept", discount_varies).alias("Intercept"),
            build_regression_stat("slope", discount_varies).alias("Slope"),
            build_regression_stat(
                "r2", f"{discount_varies} and {quantity_varies}"
            ).alias("RSquared"),
        )
    )
