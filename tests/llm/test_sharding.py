"""Tests for Hilbert curve adjacency, shard balance and shard pruning."""

import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import assert_columns_preserved, make_edge_case_rows
from tests.support import as_pandas, assert_same_table, collect_tuples
from tillroll.llm import hilbert, queries
from tillroll.llm.sharding import (
    assign_shards,
    read_shards,
    find_overlapping_shards,
    write_shards,
)


def assert_balanced_and_contiguous(sharded, num_shards):
    counts = sharded.shard.value_counts().reindex(range(num_shards), fill_value=0)
    assert counts.sum() == len(sharded) and counts.max() - counts.min() <= 1
    sorted_df = sharded.sort_values(["shard", "slot"])
    assert sorted_df.slot.tolist() == [
        slot for count in counts for slot in range(count)
    ]
    assert sorted_df.curve_index.is_monotonic_increasing


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 3), (2, 4), (3, 3), (4, 2), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    axes = list("abcde"[:dimensions])
    side_length = 1 << bits
    grid = spark.createDataFrame(
        list(product(range(side_length), repeat=dimensions)), axes
    )
    indexed_grid = hilbert.with_curve_index(
        grid, axes, [list(range(side_length - 1))] * dimensions
    )
    traversal = np.array(collect_tuples(indexed_grid.orderBy("curve_index")))
    assert traversal[:, -1].tolist() == list(range(side_length**dimensions))
    assert (np.abs(np.diff(traversal[:, :-1], axis=0)).sum(axis=1) == 1).all()


def test_bucket_edges_are_exact_quantiles(spark):
    df = spark.createDataFrame(
        list(zip(range(8), [None, None, *"aaaabc"])), "x int, y string"
    )
    assert hilbert.compute_quantile_edges(df, ["x", "y"], 2, 8) == [
        [1, 3, 5],
        [None, "a", "a"],
    ]


def test_query_produces_24_balanced_shards(spark, corpus, corpus_dir):
    sharded = queries.hilbert_sharding(spark, corpus_dir)
    sharded = as_pandas(sharded.join(corpus.select("doc_id", "text"), "doc_id"))
    assert_balanced_and_contiguous(sharded, 24)
    text_bytes = sharded.text.str.encode("utf-8")
    assert sharded["size"].equals(text_bytes.map(len) + 8)
    assert sharded.text_crc32.equals(text_bytes.map(zlib.crc32))


def test_balances_shards_by_weight_and_splits_skewed_cell(spark, as_if_huge):
    df = spark.range(3000).selectExpr(
        "id doc_id", "if(id % 2 = 0, 0, id) x", "1 + id % 90 size"
    )
    sharded = as_pandas(assign_shards(df, ["x"], 10, weight=F.col("size")))
    sizes = sharded.groupby("shard")["size"].sum()
    assert len(sizes) == 10 and (sizes - sizes.mean()).abs().max() <= 90
    assert sharded[sharded.x == 0].shard.nunique() == 5


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    df = spark.range(4096).selectExpr(
        "id doc_id", "id % 64 x", "string(100 + id div 64) y"
    )
    sharded = assign_shards(df, ["x", "y"], 16)
    write_shards(sharded, ["x", "y"], str(tmp_path))
    bounds = {"x": (17, 20), "y": ("150", "155")}
    assert [
        len(find_overlapping_shards(spark, tmp_path, {name: bounds[name]}))
        for name in bounds
    ] == [4, 4]
    assert len(find_overlapping_shards(spark, tmp_path, bounds)) == 1
    expected = sharded.where("x between 17 and 20 and y between '150' and '155'")
    assert_same_table(read_shards(spark, str(tmp_path), bounds), expected)


@pytest.mark.parametrize("shards", [5, 24])
def test_handles_edge_cases(odd_docs, shards):
    sharded = assign_shards(odd_docs, ["lang", "source", "n_chars"], shards)
    assert sharded.count() == len(make_edge_case_rows())
    assert_balanced_and_contiguous(as_pandas(sharded), shards)
    assert_columns_preserved(sharded, "shard")


def test_writes_and_reads_empty_corpus(spark, no_docs, tmp_path):
    write_shards(
        assign_shards(no_docs, ["lang", "n_chars"], 4), ["lang"], str(tmp_path)
    )
    assert read_shards(spark, str(tmp_path), {"lang": ("a", "z")}).count() == 0
