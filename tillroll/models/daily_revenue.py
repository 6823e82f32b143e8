"""Forecasting and anomaly detection for each region's daily revenue.

Spark aggregates the orders to one row per region and day. Each region's curve is then fitted within
a single task, on a series whose length depends on the date range rather than the number of orders.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.analytics.trends import aggregate_daily_totals
from tillroll.functions.money import to_dollars
from tillroll.models.holdout import hold_out_last_days
from tillroll.models.seasonal_fit import Curve, to_dense_series, find_trading_range


def _apply_model_per_region(series: DataFrame, model_fn, output_ddl: str) -> DataFrame:
    """Apply ``model_fn(days, order_counts, cents)`` to each region's series, sorted by ``Day``."""

    def apply_model(key, table):
        sorted_table = table.sort_by("Day")
        result = model_fn(
            *(
                sorted_table[name].to_numpy()
                for name in ("Day", "Orders", "RevenueCents")
            )
        )
        return pa.table(
            {"CustomerRegion": pa.repeat(key[0], len(result["Day"])), **result}
        )

    model_input = series.select("CustomerRegion", "Day", "Orders", "RevenueCents")
    return model_input.groupBy("CustomerRegion").applyInArrow(
        apply_model, f"CustomerRegion string, Day bigint, {output_ddl}"
    )


def revenue_forecast(orders: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Return each region's actual and forecast revenue for the held-out last ``horizon_days``.

    The forecast is the median daily revenue, which minimises absolute error. For a low-volume
    region the median is well below the mean, so do not sum forecasts to estimate a total.
    """

    def forecast(days, order_counts, cents):
        train_mask = days < 0
        horizon = range(horizon_days if train_mask.any() else 0)
        forecast_days = np.arange(len(horizon))
        predictions = np.zeros(len(horizon))
        if train_mask.any():
            train_range = range(days[0], 0)
            trading_range = find_trading_range(
                days[train_mask], order_counts[train_mask]
            )
            predictions = Curve.fit(
                train_range, to_dense_series(train_range, days, cents), trading_range
            ).typical(forecast_days)
        return {
            "Day": forecast_days,
            "Actual": to_dense_series(horizon, days, cents),
            "Forecast": predictions,
        }

    series, test_start = hold_out_last_days(
        aggregate_daily_totals(orders), horizon_days
    )
    return _apply_model_per_region(
        series, forecast, "Actual bigint, Forecast double"
    ).select(
        "CustomerRegion",
        F.expr(f"date_from_unix_date(int(Day + {test_start})) as OrderDay"),
        to_dollars("Actual").alias("Actual_USD"),
        to_dollars("rint(Forecast)").alias("Forecast_USD"),
    )


def daily_revenue_anomalies(orders: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return the expected revenue and an anomaly score for every region and day.

    Each region's series runs from its first order to the latest order across all regions, so that
    ongoing outages are detected. ``Score`` is in standard deviations. ``Alert`` is ``high`` or
    ``low`` beyond ``threshold``, ``stray`` for orders dated far outside the region's trading
    period, and null otherwise. Days without orders before that period never raise an alert.
    """

    def score_days(days, order_counts, cents):
        day_range = range(days[0], 1)
        trading_range = find_trading_range(days, order_counts)
        all_days = np.arange(day_range.start, day_range.stop)
        revenue = to_dense_series(day_range, days, cents)
        curve = Curve.fit(day_range, revenue, trading_range)
        return {
            "Day": all_days,
            "Orders": to_dense_series(day_range, days, order_counts),
            "Cents": revenue,
            "Expected": curve.expected(all_days),
            "Score": curve.score(all_days, revenue),
            "IsEarly": all_days < trading_range.start,
            "IsLate": all_days >= trading_range.stop,
        }

    series, latest_day = hold_out_last_days(aggregate_daily_totals(orders), 1)
    output_ddl = "Orders long, Cents long, Expected double, Score double"
    return _apply_model_per_region(
        series, score_days, f"{output_ddl}, IsEarly boolean, IsLate boolean"
    ).select(
        "CustomerRegion",
        F.expr(f"date_from_unix_date(int(Day + {latest_day})) as OrderDay"),
        "Orders",
        to_dollars("Cents").alias("Revenue_USD"),
        to_dollars("rint(Expected)").alias("Expected_USD"),
        F.expr("round(Score, 2) as Score"),
        F.when(F.expr("Orders > 0 and (IsEarly or IsLate)"), "stray")
        .when(F.col("Score") > threshold, "high")
        .when((F.col("Score") < -threshold) & ~F.col("IsEarly"), "low")
        .alias("Alert"),
    )
