"""Read and write the clean table as Parquet, either unpartitioned or partitioned by region."""

import secrets
from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillroll import files
from tillroll.functions.dates import from_epoch_micros_sql
from tillroll.functions.text import quote_name
from tillroll.schema import CLEAN_ORDER_SCHEMA, table_schema
from tillroll.settings import ROWS_PER_SALT

REGION_COLUMN = "CustomerRegion"

# Caps files at a few hundred megabytes regardless of how much data a task writes.
_MAX_ROWS_PER_FILE = 10_000_000

# Concurrent writers let a task write this many partitions without sorting by partition column.
_MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 16

# Schema of Spark's binaryFile source, which only opens files when the content column is selected.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Typical directory name length limit, and the characters escaped to three bytes in partition paths.
_MAX_NAME_BYTES = 255
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""


def _create_writer(
    rows: DataFrame, mode: str = "overwrite", scope: str = "static"
) -> DataFrameWriter:
    return rows.write.mode(mode).options(
        compression="snappy",
        maxRecordsPerFile=_MAX_ROWS_PER_FILE,
        partitionOverwriteMode=scope,
    )


def null_safe_isin(name: str, values: Collection) -> Column:
    """Return an ``isin`` predicate that also matches nulls if ``values`` contains ``None``."""
    is_in_values = F.col(name).isin([value for value in values if value is not None])
    return is_in_values | F.isnull(name) if None in values else is_in_values


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with ``schema``, keeping the declared position and type of partition columns."""
    return (
        spark.read.schema(schema)
        .parquet(path)
        .selectExpr(*map(quote_name, schema.names))
    )


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether a table directory contains anything besides hidden and metadata entries."""
    return any(
        not name.startswith(("_", ".")) for name in files.list_names(spark, path)
    )


def list_files(spark: SparkSession, path: str, partitions: StructType) -> DataFrame:
    """List the ``path`` and ``partitions`` columns of a table's files without opening them."""
    schema_ddl = BINARY_FILE_SCHEMA
    if any("=" in name for name in files.list_names(spark, path)):
        schema_ddl += f", {partitions.toDDL()}"
    files_df = spark.read.format("binaryFile").schema(schema_ddl).load(path)
    return files_df.to(table_schema(partitions.toNullable(), path=StringType()))


def read_stored_schema(
    spark: SparkSession, path: str, known: StructType = CLEAN_ORDER_SCHEMA
) -> StructType:
    """Return the ``known`` schema plus any additional columns found in the table's files."""
    if files.exists(spark, path) and not has_data(spark, path):
        return known
    merged_schema = spark.read.parquet(path, mergeSchema=True).schema
    return table_schema(
        known, StructType([f for f in merged_schema if f.name not in known.names])
    )


def read_flat(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory, inferring its schema.

    A nanosecond ``OrderDate``, which Spark reads as a long under
    ``spark.sql.legacy.parquet.nanosAsLong``, is converted back to a timestamp.
    """
    df = spark.read.parquet(path)
    if dict(df.dtypes).get("OrderDate") == "bigint":
        return df.withColumn(
            "OrderDate", F.expr(from_epoch_micros_sql("OrderDate div 1000"))
        )
    return df


def write_flat(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with Snappy-compressed Parquet and return the written table."""
    _create_writer(rows).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_region_partition_error() -> Column:
    """Return an error message if a row's region is too long for a directory name, else null."""
    max_value_bytes = _MAX_NAME_BYTES - len(REGION_COLUMN) - 1
    escaped = F.regexp_replace(REGION_COLUMN, _ESCAPED_CHARS_PATTERN, "%XX")
    is_too_long = (F.octet_length(REGION_COLUMN) > max_value_bytes // 3) & (
        F.octet_length(escaped) > max_value_bytes
    )
    return F.when(
        is_too_long,
        F.concat(F.lit("This region is too long for a folder: "), REGION_COLUMN),
    )


def validate_region_partition_names(orders: DataFrame) -> None:
    """Raise ``ValueError`` if a region in ``orders`` is too long for a partition directory name."""
    if error_row := orders.select(_get_region_partition_error()).dropna().first():
        raise ValueError(error_row[0])


def write_by_region(orders: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``orders`` partitioned by region and return the written table.

    Rebalancing coalesces a small region into one file and splits a large one across tasks. A region
    too long for a directory name raises an error naming it, before existing output is replaced.
    """
    if has_data(orders.sparkSession, path):
        validate_region_partition_names(orders)
    error = _get_region_partition_error()
    validated_region = F.when(error.isNull(), F.col(REGION_COLUMN)).otherwise(
        F.raise_error(error)
    )
    validated_df = orders.withColumn(REGION_COLUMN, validated_region)
    _create_writer(validated_df.hint("rebalance", REGION_COLUMN)).partitionBy(
        REGION_COLUMN
    ).parquet(path)
    return read_parquet(orders.sparkSession, path, orders.schema)


def copy_by_region(source_df: DataFrame, path: str) -> DataFrame:
    """Like :func:`write_by_region`, but for a materialized table that is cheap to count.

    Large regions produce well-sized files in every task, so they are neither shuffled nor sorted.
    Only the small regions are rebalanced.
    """
    spark = source_df.sparkSession
    region_counts = (
        source_df.groupBy(REGION_COLUMN)
        .count()
        .filter(F.col("count") > ROWS_PER_SALT.value(spark))
    )
    largest_regions = (
        region_counts.dropna()
        .orderBy(F.desc("count"), REGION_COLUMN)
        .take(_MAX_OPEN_FILES - 1)
    )
    if not largest_regions:
        return write_by_region(source_df, path)

    is_large = (
        F.col(REGION_COLUMN)
        .isin([row[REGION_COLUMN] for row in largest_regions])
        .eqNullSafe(True)
    )
    small_regions_df = source_df.filter(~is_large).hint("rebalance", REGION_COLUMN)
    validate_region_partition_names(source_df.select(REGION_COLUMN).distinct())
    original_max_open_files = spark.conf.get(_MAX_OPEN_FILES_KEY)
    spark.conf.set(_MAX_OPEN_FILES_KEY, _MAX_OPEN_FILES)
    try:
        _create_writer(source_df.filter(is_large).union(small_regions_df)).partitionBy(
            REGION_COLUMN
        ).parquet(path)
    finally:
        spark.conf.set(_MAX_OPEN_FILES_KEY, original_max_open_files)
    return read_parquet(spark, path, source_df.schema)


def read_by_region(
    spark: SparkSession,
    path: str,
    regions: Collection[str | None] | None = None,
    columns: Sequence[str] | None = None,
    schema: StructType = CLEAN_ORDER_SCHEMA,
) -> DataFrame:
    """Read the partitioned table, pruning to the given ``regions`` and ``columns``."""
    orders = read_parquet(spark, path, schema)
    if regions is not None:
        orders = orders.filter(null_safe_isin(REGION_COLUMN, regions))
    return orders if columns is None else orders.select(*map(quote_name, columns))


def append_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Append ``rows`` to a partitioned table as new files.

    Hadoop commits everything in an attempt's pending directory, including files left by a killed
    job, so each append uses its own attempt ID.
    """
    attempt_options = {"mapreduce.job.application.attempt.id": 1 + secrets.randbits(30)}
    _create_writer(rows, "append").options(**attempt_options).partitionBy(
        *partition_by
    ).parquet(path)


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> set[tuple]:
    """Dynamically overwrite the partitions present in ``rows`` and return their values."""
    observation = Observation()
    observed_df = rows.observe(
        observation, F.collect_set(F.struct(*partition_by)).alias("written")
    )
    _create_writer(observed_df, scope="dynamic").partitionBy(*partition_by).parquet(
        path
    )
    return {tuple(partition) for partition in observation.get["written"]}


def replace_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str], also: Collection = ()
) -> None:
    """Replace a subset of partitions with ``rows``, leaving all other files untouched.

    The last partition column sets the scope: each of its values in ``rows`` or ``also`` is
    fully replaced, so an in-scope partition that receives no rows is truncated.
    """
    written_partitions = overwrite_partitions(rows, path, partition_by)
    scope = {partition[-1] for partition in written_partitions} | set(also)
    if len(partition_by) == 1 and len(scope) == len(written_partitions):
        return
    spark = rows.sparkSession
    files_df = list_files(spark, path, rows.select(*partition_by).schema)
    existing_partitions = (
        files_df.filter(null_safe_isin(partition_by[-1], scope))
        .select(*partition_by)
        .distinct()
    )
    truncate_partitions(
        spark,
        path,
        partition_by,
        {tuple(row) for row in existing_partitions.collect()} - written_partitions,
    )


def get_partition_path(
    spark: SparkSession, path: str, partition_by: Sequence[str], partition: Sequence
) -> str:
    """Return the directory where Spark stores the given ``partition`` of a table."""
    catalog_utils = (
        spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    )
    values = (None if value is None else str(value) for value in partition)
    return files.child(
        path, *map(catalog_utils.getPartitionPathString, partition_by, values)
    )


def truncate_partitions(
    spark: SparkSession,
    path: str,
    partition_by: Sequence[str],
    partitions: Collection[tuple],
) -> None:
    """Truncate ``partitions``. A dynamic overwrite would skip them, as they receive no rows."""
    # A partitioned write of an empty DataFrame produces no data files.
    empty_df = spark.range(0, 0, numPartitions=1).selectExpr("id", "id as unused")

    def truncate_partition(partition: tuple) -> None:
        partition_path = get_partition_path(spark, path, partition_by, partition)
        _create_writer(empty_df).partitionBy("unused").parquet(partition_path)

    with ThreadPoolExecutor() as pool:
        list(pool.map(truncate_partition, partitions))
