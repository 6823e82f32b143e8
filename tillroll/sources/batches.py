"""Split an archived table into consecutive batches for a backfill."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SAMPLE_ROWS = 1000


def split_batches(df: DataFrame, split_column: str, count: int = 3) -> list[DataFrame]:
    """Split ``df`` into ``count`` similar-sized batches by ascending, non-null ``split_column``.

    Every row belongs to exactly one batch. A bounded sample is used only to pick the boundaries.
    """
    data_type = df.schema[split_column].dataType
    sample = (
        df.select(split_column, F.rand(0).alias("_Draw"))
        .orderBy("_Draw")
        .limit(_SAMPLE_ROWS)
    )
    sorted_values = sample.agg(
        F.sort_array(F.collect_list(split_column)).cast("array<string>")
    ).first()[0]
    if not sorted_values:
        return [df] * count
    boundaries = [
        F.lit(sorted_values[len(sorted_values) * n // count]).cast(data_type)
        for n in range(1, count)
    ]
    boundary_conditions = [
        F.lit(True),
        *(F.col(split_column) >= boundary for boundary in boundaries),
        F.lit(False),
    ]
    return [
        df.filter(gte_lower & ~gte_upper)
        for gte_lower, gte_upper in pairwise(boundary_conditions)
    ]
