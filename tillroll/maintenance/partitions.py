"""Maintenance of a region-partitioned table: backfill, compaction and catalog sync."""

import uuid
from collections.abc import Collection
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillroll import files
from tillroll.functions.text import quote_name
from tillroll.maintenance.journal import JournaledTable
from tillroll.operators.joins import null_safe_join
from tillroll.operators.totals import revenue, row_count, totals
from tillroll.schema import CLEAN_ORDER_SCHEMA
from tillroll.sources.catalog import OrdersTable
from tillroll.sources.parquet import (
    REGION_COLUMN,
    null_safe_isin,
    replace_partitions,
    read_stored_schema,
)
from tillroll.workspace import materialize

TARGET_FILE_BYTES = 128 << 20


def backfill_region_partitions(
    orders: DataFrame, path: str, regions: Collection[str | None]
) -> None:
    """Overwrite the partitions for ``regions`` with the matching rows of the clean ``orders``.

    Pass orders cleaned across all regions; otherwise a later duplicate with a different region
    survives deduplication. The stored table is not read, so an interrupted backfill can be rerun.
    """
    _recover_interrupted_compaction(orders.sparkSession, path)
    region_orders = orders.filter(null_safe_isin(REGION_COLUMN, regions)).hint(
        "rebalance", REGION_COLUMN
    )
    replace_partitions(region_orders, path, [REGION_COLUMN], also=regions)


def compact_region_partitions(
    spark: SparkSession, path: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact partitions with more files than their size requires, and report on all regions.

    Existing files are replaced only after the staged copy is verified to have the same row count.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"No table at {path}")
    _recover_interrupted_compaction(spark, path)
    table = JournaledTable(
        spark, path, read_stored_schema(spark, path), [REGION_COLUMN]
    )

    before = materialize(_get_region_file_stats(table.read()))
    region_stats = before.withColumn(
        "Wanted", F.ceil(F.col("Bytes") / target_bytes)
    ).collect()
    if not all(region.IsPlain for region in region_stats):
        raise ValueError(f"{path} is not a table with just one folder per region.")
    fragmented = [region for region in region_stats if region.Wanted < region.Files]
    if fragmented:
        table.rewrite(
            f"compaction-{uuid.uuid4().hex}",
            table.read().filter(
                null_safe_isin(
                    REGION_COLUMN, [region[REGION_COLUMN] for region in fragmented]
                )
            ),
            expected_rows=sum(region.StoredRows for region in fragmented),
            arrange=lambda df: _repartition_by_target_files(df, fragmented),
        )

    per_file = totals(table.read(), REGION_COLUMN, "_metadata.file_path")
    after = per_file.groupBy(REGION_COLUMN).agg(
        F.sum("RowCount").alias("StoredRows"),
        F.sum("RevenueCents").alias("RevenueCents"),
        F.count("*").alias("FilesAfter"),
    )
    return null_safe_join(
        after, before.selectExpr(REGION_COLUMN, "Files as FilesBefore"), [REGION_COLUMN]
    ).select(
        REGION_COLUMN,
        "StoredRows",
        revenue().alias("Revenue_USD"),
        "FilesBefore",
        "FilesAfter",
    )


def _recover_interrupted_compaction(spark: SparkSession, path: str) -> None:
    JournaledTable(spark, path, CLEAN_ORDER_SCHEMA, [REGION_COLUMN]).recover()


def _get_region_file_stats(df: DataFrame) -> DataFrame:
    per_file = df.groupBy(
        REGION_COLUMN, "_metadata.file_path", "_metadata.file_size"
    ).count()
    return per_file.groupBy(REGION_COLUMN).agg(
        F.count("*").alias("Files"),
        F.sum("file_size").alias("Bytes"),
        F.sum("count").alias("StoredRows"),
        F.every(
            F.col("file_path").rlike(f"/[^/=]+/{REGION_COLUMN}=[^/]+/[^/]+$")
        ).alias("IsPlain"),
    )


def _repartition_by_target_files(df: DataFrame, region_stats: list[Row]) -> DataFrame:
    """Hash each region's rows evenly over its own range of partition ids, one per target file."""
    offsets = [0, *accumulate(region.Wanted for region in region_stats)]
    region_names = F.lit([region[REGION_COLUMN] or "" for region in region_stats])
    index = F.array_position(region_names, F.expr(f"nvl({REGION_COLUMN}, '')")).cast(
        "int"
    )
    start = F.element_at(F.lit(offsets), index)
    end = F.element_at(F.lit(offsets), index + 1)
    partition_id = start + F.pmod(F.xxhash64("OrderID"), end - start)
    return df.repartitionById(offsets[-1], partition_id.cast("int"))


def sync_catalog(table: OrdersTable) -> DataFrame:
    """Sync the table's catalog partitions with its partition directories.

    Returns each region as ``added``, ``kept`` or ``dropped``, with the row count and revenue now
    visible through the catalog.
    """
    before = table.regions().selectExpr(
        REGION_COLUMN, "true as Before", "false as After"
    )
    table.sync_partitions()
    after = table.regions().selectExpr(
        REGION_COLUMN, "false as Before", "true as After"
    )
    change_sql = (
        "if(not any(Before), 'added', if(any(After), 'kept', 'dropped')) as Change"
    )
    changes = before.unionByName(after).groupBy(REGION_COLUMN).agg(F.expr(change_sql))
    return null_safe_join(
        changes, totals(table.read(), REGION_COLUMN), [REGION_COLUMN], "left"
    ).select(
        REGION_COLUMN,
        "Change",
        row_count().alias("VisibleRows"),
        F.nvl(revenue(), F.lit(0.0)).alias("Revenue_USD"),
    )


def reconcile_layouts(flat: DataFrame, partitioned: DataFrame) -> DataFrame:
    """Count the partitioned layout's surplus and missing rows per region, relative to ``flat``.

    Whole rows are compared by column name with null-safe equality, and duplicates are counted.
    Only each row's region, its id and a 128-bit fingerprint of all its values are shuffled.
    """
    columns = [F.col(quote_name(name)) for name in flat.columns]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [*columns, *(column.isNull() for column in columns)]
    hashes = {
        f"_Fingerprint{seed}": F.xxhash64(F.lit(seed), *hash_inputs) for seed in (1, 2)
    }

    def fingerprint_rows(df, *count_exprs):
        return df.withColumns(hashes).selectExpr(
            REGION_COLUMN, "OrderID", *hashes, *count_exprs
        )

    return (
        fingerprint_rows(flat, "1 as _Flat", "0 as _Copy")
        .unionByName(
            fingerprint_rows(
                partitioned.to(flat.schema.toNullable()), "0 as _Flat", "1 as _Copy"
            )
        )
        .groupBy(REGION_COLUMN, "OrderID", *hashes)
        .agg(F.expr("sum(_Flat) as _Flat"), F.expr("sum(_Copy) as _Copy"))
        .groupBy(REGION_COLUMN)
        .agg(
            F.expr("sum(_Flat) as FlatRows"),
            F.expr("sum(_Copy) as PartitionedRows"),
            F.expr("sum(greatest(_Copy - _Flat, 0)) as SurplusRows"),
            F.expr("sum(greatest(_Flat - _Copy, 0)) as MissingRows"),
        )
        .withColumn("InSync", F.expr("SurplusRows = 0 and MissingRows = 0"))
    )
