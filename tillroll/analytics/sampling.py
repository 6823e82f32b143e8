"""Deterministic, exact-size sampling for audits and quick estimates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.draws import random_bits
from tillroll.operators.joins import Lookup
from tillroll.workspace import materialize_with_metrics


def stratified_sample(
    orders: DataFrame,
    one_in: int = 100,
    seed: int = 42,
    stratum: str = "CustomerRegion",
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` orders from each stratum of n clean orders.

    Adds ``StratumRows`` (the stratum size) and ``Weight`` (the sampling weight) to each row.
    The orders with the lowest ID hashes are selected. Hashes are counted per bucket so that only
    buckets containing sampled rows are shuffled, and each of those is ranked independently.
    """
    hashed_orders, metrics = materialize_with_metrics(
        orders.withColumn("_Ticket", random_bits(seed, "OrderID", "sample")),
        rows=F.count("*"),
    )
    # Use about sqrt(row count) buckets to bound both the number of buckets and their size.
    bucket_bits = max(1, metrics["rows"].bit_length() // 2)
    bucketed_orders = hashed_orders.withColumn(
        "_Bucket", F.shiftright("_Ticket", 64 - bucket_bits)
    )

    stratum_window = Window.partitionBy(stratum)
    candidate_buckets = (
        bucketed_orders.groupBy(stratum, "_Bucket")
        .count()
        .withColumns(
            {
                "_Before": F.sum("count").over(stratum_window.orderBy("_Bucket"))
                - F.col("count"),
                "StratumRows": F.sum("count").over(stratum_window),
            }
        )
        .withColumn("_Quota", F.expr(f"(StratumRows - 1) div {int(one_in)} + 1"))
        .filter("_Before < _Quota")
        .drop("count")
    )
    bucket_window = Window.partitionBy(stratum, "_Bucket").orderBy("_Ticket", "OrderID")
    return (
        Lookup(candidate_buckets, stratum, "_Bucket")
        .attach(bucketed_orders)
        .withColumn("_Place", F.row_number().over(bucket_window))
        .filter("_Before + _Place <= _Quota")
        .select(
            *orders.columns, "StratumRows", F.expr("StratumRows / _Quota as Weight")
        )
    )
