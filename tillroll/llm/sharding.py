"""Shard a corpus along a Hilbert curve to enable file skipping for filters on any dimension."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import files
from tillroll.llm import hilbert
from tillroll.llm.corpus import pack_documents, unpack_documents
from tillroll.operators.joins import Lookup
from tillroll.operators.ordered import apply_range_partitioned_window
from tillroll.workspace import materialize_with_metrics


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    tie_break: Sequence[str] = ("doc_id",),
    weight: Column | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard`` and a consecutive ``slot`` within each shard.

    Each dimension is bucketed into ``2^bits`` cells at its exact quantiles, with nulls first. Rows
    are sorted by Hilbert index, then by ``tie_break``, and split into contiguous shards whose row
    counts differ by at most one. If ``weight`` is given, such as row size in bytes, each shard's
    total weight is instead within one row's weight of the mean; weights that are null or below 1
    count as 1. Shard boundaries can fall inside a cell, so a skewed cell can span several shards.

    Every row is returned once, and duplicate rows get separate slots. With fewer rows than shards,
    some shards are empty. All columns go through the sort, so pass only those that are needed.
    """
    if not (
        1 <= len(dimensions) <= hilbert.MAX_DIMENSIONS and 1 <= bits <= hilbert.MAX_BITS
    ):
        raise ValueError(
            f"Use 1 to {hilbert.MAX_DIMENSIONS} dimensions of 1 to {hilbert.MAX_BITS} bits."
        )
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    axis_cols = {f"axis_{index}": name for index, name in enumerate(dimensions)}
    tie_cols = {f"tie_{index}": name for index, name in enumerate(tie_break)}
    row_weight = (
        F.lit(1) if weight is None else F.greatest(weight, F.lit(1)).cast("bigint")
    )
    materialized, metrics = materialize_with_metrics(
        df, rows=F.count("*"), load=F.sum(row_weight)
    )
    keyed = pack_documents(
        materialized,
        row_weight.alias("load"),
        *(F.col(name).alias(alias) for alias, name in (axis_cols | tie_cols).items()),
    )

    quantile_edges = hilbert.compute_quantile_edges(
        keyed, list(axis_cols), bits, metrics["rows"]
    )
    indexed = hilbert.with_curve_index(keyed, list(axis_cols), quantile_edges).drop(
        *axis_cols
    )
    ranked = apply_range_partitioned_window(
        indexed,
        [],
        ["curve_index", *tie_cols],
        number="place",
        running={"through": "load"},
    )
    doubled_midpoint = "cast(2 * through - load as decimal(20))"
    sharded = ranked.withColumn(
        "shard",
        F.expr(
            f"int({doubled_midpoint} * {num_shards} div {2 * (metrics['load'] or 1)})"
        ),
    )
    shard_offsets = Lookup(
        sharded.groupBy("shard").agg(F.min("place").alias("first_place")), "shard"
    )
    return unpack_documents(
        shard_offsets.attach(sharded),
        curve_index=F.col("curve_index"),
        shard=F.col("shard"),
        slot=F.col("place") - F.col("first_place"),
    )


def write_shards(sharded: DataFrame, dimensions: Sequence[str], path: str) -> None:
    """Write the result of :func:`assign_shards` to ``path``, overwriting any previous output.

    ``data`` is partitioned by shard, with each file sorted by slot. ``manifest`` has one row per
    shard with its row count (``rows``) and per-dimension bounds (``low`` and ``high``).
    """
    sorted_df = sharded.sortWithinPartitions("shard", "slot")
    sorted_df.write.option("partitionOverwriteMode", "static").parquet(
        files.child(path, "data"), "overwrite", "shard"
    )
    sharded.limit(0).write.parquet(files.child(path, "columns"), "overwrite")
    manifest = sharded.groupBy("shard").agg(
        F.count("*").alias("rows"),
        F.struct(*(F.min(name).alias(name) for name in dimensions)).alias("low"),
        F.struct(*(F.max(name).alias(name) for name in dimensions)).alias("high"),
    )
    manifest.write.parquet(files.child(path, "manifest"), "overwrite")


def find_overlapping_shards(
    spark: SparkSession, path: str, bounds: Mapping[str, tuple]
) -> list[int]:
    """Return the shards that overlap ``bounds``, which maps dimensions to inclusive ranges."""
    manifest = spark.read.parquet(files.child(path, "manifest"))
    for name, (low, high) in bounds.items():
        manifest = manifest.filter(
            (F.col("high")[name] >= low) & (F.col("low")[name] <= high)
        )
    return sorted(row.shard for row in manifest.select("shard").collect())


def read_shards(
    spark: SparkSession, path: str, bounds: Mapping[str, tuple]
) -> DataFrame:
    """Read the rows within ``bounds``, pruning shards that do not overlap."""
    schema = spark.read.parquet(files.child(path, "columns")).schema
    df = spark.read.schema(schema).parquet(files.child(path, "data")).to(schema)
    for name, (low, high) in bounds.items():
        df = df.filter(F.col(name).between(low, high))
    return df.filter(F.col("shard").isin(find_overlapping_shards(spark, path, bounds)))
