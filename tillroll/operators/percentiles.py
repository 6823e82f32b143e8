"""Exact percentiles without sorting or buffering a whole group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import Lookup

# Buckets are about 0.1% wide, so monetary values need at most about 40,000 buckets per group.
_BUCKETS_PER_LOG_UNIT = 1024


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return ``RowCount`` and nearest-rank percentiles (``P<n>``) of a numeric column per group.

    Percentile p of n values is the value at rank ceil(p * n / 100). The first pass builds a
    log-scale histogram to find the buckets containing those ranks. The second pass sorts only the
    distinct values in those buckets. ``df`` is scanned twice, so it should be cheap to read.
    """
    bucket = F.expr(
        f"floor(sign({column}) * log1p(abs({column})) * {_BUCKETS_PER_LOG_UNIT})"
    )
    bucketed_df = df.filter(f"{column} is not null").select(
        *keys, column, bucket.alias("_Band")
    )
    rank_exprs = {
        p: f"greatest(1, ({p} * RowCount + 99) div 100)" for p in map(int, percentiles)
    }

    group_window = Window.partitionBy(*keys)
    histogram_df = bucketed_df.groupBy(*keys, "_Band").agg(
        F.count("*").alias("_InBand")
    )
    target_buckets_df = histogram_df.withColumns(
        {
            "_Before": F.sum("_InBand").over(group_window.orderBy("_Band"))
            - F.col("_InBand"),
            "RowCount": F.sum("_InBand").over(group_window),
        }
    ).filter(
        " or ".join(
            f"{rank} - _Before between 1 and _InBand" for rank in rank_exprs.values()
        )
    )

    bucket_window = Window.partitionBy(*keys, "_Band").orderBy(column)
    cumulative_counts_df = (
        Lookup(target_buckets_df, *keys, "_Band")
        .attach(bucketed_df)
        .groupBy(*keys, "_Band", "_Before", "RowCount", column)
        .agg(F.count("*").alias("_Equal"))
        .withColumn("_Through", F.col("_Before") + F.sum("_Equal").over(bucket_window))
    )
    percentile_aggs = [
        F.expr(f"min({column}) filter (where _Through >= {rank})").alias(f"P{p}")
        for p, rank in rank_exprs.items()
    ]
    return cumulative_counts_df.groupBy(*keys, "RowCount").agg(*percentile_aggs)
