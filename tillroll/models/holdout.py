"""Time-based train/test splitting for backtesting models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.workspace import materialize_with_metrics


def hold_out_last_days(df: DataFrame, test_days: int) -> tuple[DataFrame, int]:
    """Materialize ``df`` and add ``Day``, the offset of ``OrderDay`` from the first test day.

    The test period is the ``test_days`` calendar days ending on the latest ``OrderDay``, so the
    training rows are exactly those with a negative ``Day``. Also returns the first test day, in
    days since the Unix epoch.
    """
    materialized, metrics = materialize_with_metrics(
        df, latest=F.expr("nvl(max(unix_date(OrderDay)), 0)")
    )
    test_start = metrics["latest"] - test_days + 1
    return (
        materialized.withColumn("Day", F.unix_date("OrderDay") - test_start),
        test_start,
    )
