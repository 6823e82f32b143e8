"""Product revenue, pricing and discount profitability reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import to_cents, to_dollars, percent, rounded_product
from tillroll.operators import totals as measure
from tillroll.operators.ordered import (
    first_per_group,
    apply_range_partitioned_window,
    top_n_per_group,
)
from tillroll.operators.totals import order_totals, totals


def top_products_per_region(orders: DataFrame, count: int = 5) -> DataFrame:
    """Return each region's top ``count`` named products by revenue, breaking ties by name."""
    product_totals = totals(
        orders.filter("ProductName is not null"), "CustomerRegion", "ProductName"
    )
    sort_order = [F.desc("RevenueCents"), "ProductName"]
    return top_n_per_group(
        product_totals, ["CustomerRegion"], sort_order, count
    ).select(
        "CustomerRegion",
        "Position",
        "ProductName",
        measure.row_count().alias("Orders"),
        measure.units().alias("Units"),
        measure.revenue().alias("Revenue_USD"),
        measure.profit().alias("Profit_USD"),
    )


def product_abc_classes(
    orders: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all named products by revenue and assign each an ABC class.

    A product is class A if the cumulative revenue share of higher-ranked products is below
    ``a_percent``, B if it is below ``b_percent``, and C otherwise.
    """
    product_totals = totals(orders.filter("ProductName is not null"), "ProductName")
    ranked = apply_range_partitioned_window(
        product_totals.select("ProductName", "RevenueCents"),
        keys=[],
        order=[F.desc("RevenueCents"), "ProductName"],
        number="Position",
        running={"ThroughCents": "RevenueCents"},
    )
    preceding_percent_expr = (
        "(ThroughCents - RevenueCents) * 100bd div nullif(AllCents, 0)"
    )
    return ranked.withColumn(
        "AllCents", ranked.select(F.sum("RevenueCents")).scalar()
    ).select(
        "ProductName",
        F.expr("int(Position) as Position"),
        measure.revenue().alias("Revenue_USD"),
        percent("ThroughCents", "AllCents").alias("CumulativeShare_Pct"),
        F.when(F.expr(preceding_percent_expr) < a_percent, "A")
        .when(F.expr(preceding_percent_expr) < b_percent, "B")
        .otherwise("C")
        .alias("RevenueClass"),
    )


def discount_profitability(orders: DataFrame) -> DataFrame:
    """Aggregate discount cost, revenue and profit by category and discount in basis points."""
    discount_bps = rounded_product("10000L", "DiscountPct").alias("DiscountBasisPoints")
    discount_totals = orders.groupBy("ProductCategory", discount_bps).agg(
        *order_totals(),
        F.expr("count_if(Profit < 0) as LossOrders"),
        F.sum(to_cents("DiscountAmount")).alias("DiscountCents"),
    )
    return discount_totals.select(
        "ProductCategory",
        "DiscountBasisPoints",
        measure.row_count().alias("Orders"),
        "LossOrders",
        measure.units().alias("Units"),
        to_dollars("DiscountCents").alias("Discount_USD"),
        measure.revenue().alias("Revenue_USD"),
        measure.profit().alias("Profit_USD"),
        measure.average_margin().alias("AvgMargin_Pct"),
    )


def price_volume_bridge(orders: DataFrame) -> DataFrame:
    """Decompose each category's year-over-year revenue change, where both years have orders.

    For products sold in both years, the change in units at the prior year's realised price is the
    volume effect and the remainder is the price effect. The two effects, plus revenue from new
    products, minus revenue from lost products, equal the total change.
    """
    annual_sales = totals(orders, "ProductCategory", "ProductName", "Year").filter(
        "Year is not null"
    )
    # Explode each row into two: one for its own year and one as the next year's prior-year figures.
    product_yoy = (
        annual_sales.withColumn("Age", F.expr("explode(array(0, 1))"))
        .groupBy("ProductCategory", "ProductName", F.expr("Year + Age").alias("Year"))
        .agg(
            F.expr("sum(UnitCount) filter (where Age = 0) as Units"),
            F.expr("sum(UnitCount) filter (where Age = 1) as PriorUnits"),
            F.expr("sum(RevenueCents) filter (where Age = 0) as Cents"),
            F.expr("sum(RevenueCents) filter (where Age = 1) as PriorCents"),
        )
    )
    # Cast to decimal so that the sum of fractional cents does not depend on the order of addition.
    volume_effect_expr = (
        "cast((Units - PriorUnits) * (PriorCents / PriorUnits) as decimal(28, 9))"
    )
    category_yoy = product_yoy.groupBy("ProductCategory", "Year").agg(
        F.expr("sum(PriorCents) as PriorCents"),
        F.expr("sum(Cents) as Cents"),
        F.expr(f"nvl(sum({volume_effect_expr}), 0) as Volume"),
        F.expr("nvl(sum(Cents - PriorCents), 0) as Continuing"),
        F.expr("nvl(sum(Cents) filter (where PriorCents is null), 0) as Gained"),
        F.expr("nvl(sum(PriorCents) filter (where Cents is null), 0) as Lost"),
    )
    return category_yoy.filter("PriorCents is not null and Cents is not null").select(
        "ProductCategory",
        "Year",
        to_dollars("PriorCents").alias("PriorRevenue_USD"),
        to_dollars("Cents").alias("Revenue_USD"),
        F.expr("double(round(Volume, 4) / 100) as VolumeEffect_USD"),
        F.expr("double(round(Continuing - Volume, 4) / 100) as PriceEffect_USD"),
        to_dollars("Gained").alias("NewProducts_USD"),
        to_dollars("Lost").alias("LostProducts_USD"),
    )


def product_price_history(orders: DataFrame) -> DataFrame:
    """Infer product price history from orders, since past price lists were not retained.

    A product's monthly price is the mode of its unit prices (the lowest on a tie), which filters
    out manually entered prices. The result has one row per run of months with the same price.
    """
    price_counts = (
        orders.groupBy("ProductName", "YearMonth", to_cents("UnitPrice").alias("Cents"))
        .agg(F.count("*").alias("Orders"))
        .dropna()
    )
    product_window = Window.partitionBy("ProductName").orderBy("YearMonth")
    return (
        first_per_group(
            price_counts, ["ProductName", "YearMonth"], [F.desc("Orders"), "Cents"]
        )
        .withColumn("Earlier", F.lag("Cents").over(product_window))
        .withColumn("Run", F.count_if(F.expr("Cents != Earlier")).over(product_window))
        .groupBy("ProductName", "Run", "Cents")
        .agg(
            F.min("YearMonth").alias("FirstMonth"),
            F.max("YearMonth").alias("LastMonth"),
            F.sum("Orders").alias("OrdersAtPrice"),
            F.min_by("Earlier", "YearMonth").alias("Earlier"),
        )
        .select(
            "ProductName",
            "FirstMonth",
            "LastMonth",
            to_dollars("Cents").alias("UnitPrice"),
            "OrdersAtPrice",
            percent("Cents - Earlier", "Earlier").alias("PriceChange_Pct"),
        )
    )
