"""Test top-k vector search against brute-force results."""

import math

import numpy as np
import pytest

from tests.llm.corpora import run_corpus_sql
from tests.support import assert_same_table, collect_sorted_tuples
from tillroll.llm import queries
from tillroll.llm.corpus import read_corpus_table
from tillroll.llm.kd_tree import METRICS, UNBOUNDED, KdTree
from tillroll.llm.vector_search import find_nearest_neighbours, quantize
from tillroll.sql_files import load_sql

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def test_top_k_search_matches_reference_sql(spark, corpus_dir):
    embeddings = read_corpus_table(spark, corpus_dir, "embeddings")
    expected = run_corpus_sql(load_sql("top_inner_products"), embeddings=embeddings)
    assert_same_table(queries.top_k_search(spark, corpus_dir), expected)


@pytest.mark.parametrize("metric", ["inner_product", "squared_distance"])
def test_many_shards_and_blocks_match_brute_force_with_ties(spark, metric):
    points = np.random.default_rng(1).integers(-4, 5, (900, 3))
    points[::3] = [4, 4, 4]
    vectors = spark.createDataFrame(list(enumerate(points.tolist())), VECTOR_SCHEMA)
    options = {"rows_per_shard": 70, "queries_per_block": 7, "leaf_size": 4}
    actual = find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 50 = 0"), 6, metric, **options
    )

    expected = []
    for query in range(0, 900, 50):
        distances = ((points - points[query]) ** 2).sum(axis=1)
        sign, scores = (
            (-1, points @ points[query])
            if metric == "inner_product"
            else (1, distances)
        )
        top_k = sorted(
            set(range(900)) - {query}, key=lambda row: (sign * scores[row], row)
        )[:6]
        expected += [
            (query, rank, row, scores[row]) for rank, row in enumerate(top_k, 1)
        ]
    assert collect_sorted_tuples(actual) == expected


def test_bounding_boxes_and_initial_bound_prune_most_leaves():
    points = np.random.default_rng(2).integers(0, 10_000, (16_384, 3))
    tree = KdTree(np.arange(len(points)), points, "squared_distance", leaf_size=16)
    assert tree.search(points[5], 10)[0] == (0, 5)
    assert (leaves_read := tree.leaves_read) < 20
    assert tree.search(np.array([-500, -500, -500]), 10, kth=(100, 0)) == []
    assert tree.leaves_read == leaves_read


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize("scale", [1, 2**26 + 1, 2**40 + 1])
def test_batch_search_respects_per_query_bounds(metric, scale):
    points = np.random.default_rng(3).integers(-5, 6, (700, 3)) * scale
    exact_points = points.astype(object)
    distances = ((exact_points[:, None] - exact_points) ** 2).sum(axis=2)
    costs = (
        distances if metric == "squared_distance" else -exact_points @ exact_points.T
    )
    ranked = [sorted(zip(query_costs, range(700))) for query_costs in costs.tolist()]
    bounds = [
        UNBOUNDED if row % 2 else ranking[row % 9] for row, ranking in enumerate(ranked)
    ]

    top_k = KdTree(np.arange(700), points, metric, 16).search_all(
        points, 5, bounds, range(700)
    )
    for row, is_found in enumerate(top_k.is_found):
        expected = [
            pair for pair in ranked[row] if pair <= bounds[row] and pair[1] != row
        ][:5]
        assert (
            list(zip(top_k.costs[row, is_found], top_k.ids[row, is_found])) == expected
        )


def test_batch_search_prunes_most_leaves():
    points = np.random.default_rng(4).integers(0, 10_000, (16_384, 3))
    tree = KdTree(np.arange(len(points)), points, "squared_distance", leaf_size=16)
    top_k = tree.search_all(points, 3, [UNBOUNDED] * len(points))
    assert top_k.ids[:, 0].tolist() == list(range(len(points)))
    assert tree.leaves_read / len(points) < 40


def test_duplicate_vectors_are_pruned_by_id():
    tree = KdTree(
        np.arange(4096)[::-1], np.ones((4096, 8), np.int64), "inner_product", 16
    )
    assert tree.search(np.ones(8, np.int64), 2, skip_id=0) == [(-8, 1), (-8, 2)]
    assert tree.leaves_read == 1


def test_inner_product_is_exact_when_partial_sums_exceed_int64():
    points = np.array([[2**40, 1 - 2**40], [-(2**40), -(2**40)], [0, 0]])
    tree = KdTree(np.arange(3), points, "inner_product", 1)
    assert tree.search(np.array([2**40, 2**40]), 2) == [(-(2**40), 0), (0, 2)]


def test_search_handles_edge_case_vectors_and_empty_input(spark):
    rows = [
        (0, [1.0, -0.1]),
        (0, [1.0, -0.1]),
        (1, [0.5]),
        (2, []),
        (3, None),
        (4, [1.0, None]),
        (5, [math.nan, 1.0]),
        (6, [1.0, -math.inf]),
        (None, [9.0, 9.0]),
        (7, [0.5, 0.5, 3.0]),
    ]
    embeddings = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    vectors = embeddings.withColumn("vector", quantize("embedding", 4)).selectExpr(
        "*", "'x' shard"
    )
    actual = find_nearest_neighbours(vectors, vectors.filter("vec_id in (0, 3, 5)"))
    assert collect_sorted_tuples(actual) == [(0, 1, 1, 8), (0, 2, 7, 6), (0, 3, 2, 0)]
    assert find_nearest_neighbours(vectors.limit(0), vectors).count() == 0
    assert find_nearest_neighbours(vectors, vectors.limit(0)).count() == 0
