"""Read the first row of many files in parallel on the executors."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_NO_SPLIT_PARTITION_BYTES = 1 << 44


def read_first_row_per_file(
    spark: SparkSession, scan: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Return the first row that ``scan`` produces for each file, without reading the rest.

    ``scan`` must read with the session passed to it, and may filter and project but not shuffle.
    That session is a clone of ``spark`` configured to run exactly one task per file.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set("spark.sql.files.maxPartitionBytes", _NO_SPLIT_PARTITION_BYTES)
    session.conf.set("spark.sql.files.openCostInBytes", _NO_SPLIT_PARTITION_BYTES)
    session.conf.unset("spark.sql.files.maxPartitionNum")

    # limit() plans a GlobalLimit over a per-partition LocalLimit. Keep only the LocalLimit.
    local_limit_plan = scan(session).limit(1)._jdf.logicalPlan().child()
    dataset_class = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, local_limit_plan), spark
    )
