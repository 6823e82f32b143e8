"""Row prefiltering for bounded hash-based sampling."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_sample_prefilter(
    row_hash: Column, limit: int, row_count: Column | int
) -> Column:
    """Check whether a 64-bit hash is plausibly among the lowest ``limit`` of ``row_count`` hashes.

    Roughly ``2 * limit`` rows pass. Without this filter, every task would send its lowest ``limit``
    rows to the single task that applies the global limit.
    """
    return row_hash / 2.0**64 + 0.5 <= F.try_divide(
        F.lit(2 * limit + 30), F.lit(row_count)
    )
