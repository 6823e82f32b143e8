"""Repeat purchase propensity model."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.analytics.customers import filter_dated_customer_orders
from tillroll.functions.dates import to_day
from tillroll.models.holdout import hold_out_last_days
from tillroll.workspace import materialize_with_metrics

_FEATURES = (
    "ln(IdleDays)",
    "sqrt(IdleDays / 365)",
    "ln(TenureDays)",
    "ln(PriorOrders)",
    "log1p(LastQuarter)",
    "log1p(LastYear)",
)


def repeat_purchase_model(orders: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Return each customer's reorder ``Probability`` and outcome for the last ``horizon_days``.

    A logistic regression is trained on the preceding period, with features as of its start and
    labels from the orders placed during it, so no test data leaks into the predictions.
    """
    daily_orders = (
        filter_dated_customer_orders(orders)
        .groupBy("CustomerID", to_day("OrderDate").alias("OrderDay"))
        .agg(F.count("*").alias("Orders"))
    )
    with_day_offset, _ = hold_out_last_days(daily_orders, horizon_days)
    train_orders = with_day_offset.filter("Day < 0").withColumn(
        "Day", F.col("Day") + horizon_days
    )
    probability = _fit_repeat_probability(
        _build_customer_features(train_orders), horizon_days
    )
    return _build_customer_features(with_day_offset).select(
        "CustomerID", "PriorOrders", "Reordered", probability.alias("Probability")
    )


def _build_customer_features(daily_orders: DataFrame) -> DataFrame:
    """Build customer features from orders before day 0, and the label from day 0 onwards."""
    return (
        daily_orders.groupBy("CustomerID")
        .agg(
            F.expr("sum(if(Day < 0, Orders, 0)) as PriorOrders"),
            F.expr("sum(if(Day between -90 and -1, Orders, 0)) as LastQuarter"),
            F.expr("sum(if(Day between -365 and -1, Orders, 0)) as LastYear"),
            F.expr("-max(if(Day < 0, Day, null)) as IdleDays"),
            F.expr("-min(Day) as TenureDays"),
            F.expr("max(Day) >= 0 as Reordered"),
        )
        .filter("PriorOrders > 0")
    )


def _fit_repeat_probability(examples: DataFrame, horizon_days: int) -> Column:
    """Fit the model and return the reorder probability as an expression over customer features.

    Falls back to each customer's historical order rate unless the examples contain both classes.
    """
    materialized, metrics = materialize_with_metrics(
        examples, mixed=F.expr("bool_or(Reordered) and not bool_and(Reordered)")
    )
    if not metrics["mixed"]:
        daily_order_rate = F.col("PriorOrders") / (F.col("TenureDays") + horizon_days)
        return 1 - F.exp(-horizon_days * daily_order_rate)

    features = [F.expr(feature) for feature in _FEATURES]
    training = materialized.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.expr("double(Reordered) as label"),
    )
    model = LogisticRegression(regParam=0.005, maxIter=50, tol=1e-4).fit(training)
    # Round for reproducibility: the low-order bits depend on the order of the partial sums.
    weights = model.coefficients.toArray().round(4).tolist()
    log_odds = round(model.intercept, 4) + sum(w * x for w, x in zip(weights, features))
    return 1 / (1 + F.exp(-log_odds))
