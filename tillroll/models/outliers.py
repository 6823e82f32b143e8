"""Order value outlier detection by iterative sigma clipping."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import Lookup
from tillroll.workspace import materialize

_LOG_SALES_SQL = "log1p(NetSales)"

# Prevents floating-point error from flagging a value that lies exactly on a bound.
_BOUND_TOLERANCE_FACTOR = 1 + 1e-12


def order_value_outliers(
    orders: DataFrame, deviations: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Return orders whose log value is more than ``deviations`` sigmas from the category mean.

    Each pass recomputes the mean and standard deviation without the flagged orders, so extreme
    outliers cannot mask milder ones. ``FlaggedInRound`` is the pass that first flagged an order.
    Passes run on a histogram of distinct values, and the orders are filtered once at the end.
    """
    order_values = materialize(orders.select("OrderID", "ProductCategory", "NetSales"))
    histogram = materialize(
        order_values.groupBy("ProductCategory", "NetSales")
        .agg(F.count("*").alias("Orders"))
        .selectExpr("ProductCategory", "Orders", f"{_LOG_SALES_SQL} as X")
    )
    initial_bounds = histogram.groupBy("ProductCategory").agg(
        F.expr("sum(X * Orders) / sum(Orders) as Mean"),
        F.expr("double('-inf') as Low"),
        F.expr("double('inf') as High"),
    )
    bounds = Lookup(initial_bounds, "ProductCategory")
    bounds_per_pass = []
    for pass_number in range(1, max_passes + 1):
        bounds = Lookup(
            _tighten_bounds(bounds.attach(histogram), deviations), "ProductCategory"
        )
        bounds_per_pass.append(bounds.table.withColumn("Pass", F.lit(pass_number)))
        if not bounds.row_count:
            break

    bounds_history = (
        reduce(DataFrame.unionByName, bounds_per_pass)
        .groupBy("ProductCategory")
        .agg(
            F.expr("sort_array(collect_list(struct(Pass, Low, High))) as Fences"),
            F.expr("max(Low) as Low"),
            F.expr("min(High) as High"),
        )
    )
    violations_sql = f"filter(Fences, fence -> {_LOG_SALES_SQL} < fence.Low or {_LOG_SALES_SQL} > fence.High)"
    return (
        Lookup(bounds_history, "ProductCategory")
        .attach(order_values)
        .filter(f"{_LOG_SALES_SQL} not between Low and High")
        .selectExpr(
            "OrderID",
            "ProductCategory",
            "NetSales",
            f"{violations_sql}[0].Pass as FlaggedInRound",
            f"if({_LOG_SALES_SQL} > High, 'high', 'low') as Side",
        )
    )


def _tighten_bounds(histogram_with_bounds: DataFrame, deviations: float) -> DataFrame:
    """Compute the next bounds, keeping only the categories where they exclude more values.

    Squared deviations are centred on the previous mean to keep the variance numerically stable.
    """
    half_width_sql = f"{deviations * _BOUND_TOLERANCE_FACTOR!r}d * sqrt(greatest(Square - Shift * Shift, 0))"
    return (
        histogram_with_bounds.filter("X between Low and High")
        .groupBy("ProductCategory", "Mean", "Low", "High")
        .agg(
            F.expr("sum((X - Mean) * Orders) / sum(Orders) as Shift"),
            F.expr("sum((X - Mean) * (X - Mean) * Orders) / sum(Orders) as Square"),
            F.expr("min(X) as Least"),
            F.expr("max(X) as Most"),
        )
        .withColumns(
            {
                "Mean": F.expr("Mean + Shift"),
                "Low": F.expr(f"greatest(Low, Mean + Shift - {half_width_sql})"),
                "High": F.expr(f"least(High, Mean + Shift + {half_width_sql})"),
            }
        )
        .filter("Least < Most and (Least < Low or Most > High)")
        .select("ProductCategory", "Mean", "Low", "High")
    )
