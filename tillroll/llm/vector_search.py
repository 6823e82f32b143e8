"""Exact top-k vector search with one KD-tree per shard."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.kd_tree import METRICS, UNBOUNDED, KdTree
from tillroll.operators.ordered import top_n_per_group
from tillroll.workspace import materialize, materialize_with_metrics

_RESULT_COLUMNS = ("query_id", "vec_id", "cost", "place")


def quantize(embedding: str, scale: int) -> Column:
    """Scale and floor each component. Return null if any component is null or not finite."""
    components = F.col(embedding).cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite, F.transform(components, lambda x: F.floor(x * scale)))


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    metric: str = "inner_product",
    exclude_self: bool = True,
    rows_per_shard: int = 65_536,
    queries_per_block: int = 16_384,
    leaf_size: int = 128,
) -> DataFrame:
    """Find the ``k`` nearest vectors for each query.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer array ``vector``; see :func:`quantize`. The score
    is the exact ``inner_product`` or ``squared_distance`` and must fit in 64 bits. Ties go to the
    smaller id, and a query with fewer than ``k`` candidates returns them all. Rows with a null id
    or vector are dropped, ids are deduplicated by keeping the minimum vector, and short vectors
    are zero-padded.

    Vectors are hash-partitioned by id into shards, and queries into blocks, so a task holds one
    shard and one block regardless of how the vectors cluster. Each query first searches a single
    shard. The kth neighbour found there is used as a bound to prune the KD-tree search in the
    remaining shards.
    """
    if (
        metric not in METRICS
        or min(k, rows_per_shard, queries_per_block, leaf_size) < 1
    ):
        raise ValueError(
            f"Sizes must be positive and the metric one of {', '.join(METRICS)}."
        )
    vectors, vector_count = _prepare_vectors(vectors)
    queries, query_count = _prepare_vectors(queries)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = max(math.ceil(vector_count / rows_per_shard), parallelism)
    num_blocks = max(math.ceil(query_count / queries_per_block), 1)

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def hash_bucket(salt: str, num_buckets: int) -> Column:
        return F.pmod(F.hash(F.lit(salt), "vec_id"), F.lit(num_buckets))

    sharded_vectors = vectors.withColumn(
        "shard", hash_bucket("shard", num_shards)
    ).withColumn("block", explode_range(num_blocks))
    search_shard = partial(_search_shard, k, metric, exclude_self, leaf_size)

    def search(routed_queries: DataFrame) -> DataFrame:
        return (
            sharded_vectors.groupBy("shard", "block")
            .cogroup(
                routed_queries.withColumn(
                    "block", hash_bucket("block", num_blocks)
                ).groupBy("shard", "block")
            )
            .applyInArrow(
                lambda shard, block: search_shard(shard, block),
                ", ".join(f"{name} bigint" for name in _RESULT_COLUMNS),
            )
        )

    initial_shard = hash_bucket("home", num_shards)
    no_bound = F.lit(None).cast("array<bigint>")
    initial_results = materialize(
        search(queries.withColumns({"shard": initial_shard, "kth": no_bound}))
    )
    bounds = initial_results.filter(F.col("place") == k).select(
        F.col("query_id").alias("vec_id"), F.array("cost", "vec_id").alias("kth")
    )
    remaining_results = search(
        queries.join(bounds, "vec_id", "left")
        .withColumn("shard", explode_range(num_shards))
        .filter(F.col("shard") != initial_shard)
    )
    top_k = top_n_per_group(
        initial_results.unionByName(remaining_results),
        ["query_id"],
        ["cost", "vec_id"],
        k,
    )
    score = F.col("cost") * METRICS[metric].sign
    return top_k.select(
        "query_id", F.col("Position").alias("rank"), "vec_id", score.alias("score")
    )


def _prepare_vectors(df: DataFrame) -> tuple[DataFrame, int]:
    """Drop rows containing nulls, deduplicate by id, and return the result with its row count."""
    deduplicated, metrics = materialize_with_metrics(
        df.select(F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>"))
        .filter("vec_id is not null and forall(vector, x -> x is not null)")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector")),
        rows=F.count("*"),
    )
    return deduplicated, metrics["rows"]


def _pad_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    value_mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
    matrix = np.zeros(value_mask.shape, np.int64)
    matrix[value_mask] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _search_shard(
    k: int,
    metric: str,
    exclude_self: bool,
    leaf_size: int,
    shard: pa.Table,
    block: pa.Table,
) -> pa.Table:
    if not (shard.num_rows and block.num_rows):
        return pa.table({name: pa.array([], pa.int64()) for name in _RESULT_COLUMNS})
    padded = _pad_vectors(
        pa.chunked_array(shard["vector"].chunks + block["vector"].chunks)
    )
    points, queries = np.split(padded, [shard.num_rows])
    tree = KdTree(shard["vec_id"].to_numpy(), points, metric, leaf_size)
    query_ids = block["vec_id"].to_numpy()
    bounds = [kth or UNBOUNDED for kth in block["kth"].to_pylist()]
    top_k = tree.search_all(queries, k, bounds, query_ids if exclude_self else None)
    rows, ranks = indices = np.nonzero(top_k.is_found)
    columns = [
        query_ids[rows],
        top_k.ids[indices],
        top_k.costs[indices].astype(np.int64),
        ranks + 1,
    ]
    return pa.table(columns, names=_RESULT_COLUMNS)
