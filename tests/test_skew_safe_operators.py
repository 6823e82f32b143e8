"""Test windows, percentiles and joins on skewed data where one hot key has half of the rows."""

import random
from math import ceil

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_table,
    get_physical_plan,
    session_settings,
    measure_task_metric,
    collect_tuples,
)
from tillroll.operators.joins import Lookup, null_safe_join, salted_join
from tillroll.operators.ordered import apply_range_partitioned_window
from tillroll.operators.percentiles import exact_percentiles
from tillroll.workspace import materialize

ROWS = 2000


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    keys = [
        rng.choice(["hot", "hot", None, f"k{rng.randint(0, 99)}"]) for _ in range(ROWS)
    ]
    values = [
        rng.choice([None, 0, 5, rng.randint(-(10**6), 10**6)]) for _ in range(ROWS)
    ]
    positions = rng.sample(range(ROWS), ROWS)
    return spark.createDataFrame(
        pa.table({"Key": keys, "Place": positions, "Value": values})
    )


@pytest.fixture(scope="module")
def facts(rows):
    return (
        rows.filter("not Key <=> 'k1'").groupBy("Key").agg(F.max("Place").alias("Last"))
    )


@pytest.mark.parametrize("keys", [["Key"], []])
def test_range_partitioned_window_matches_native_window(rows, keys):
    actual = apply_range_partitioned_window(
        rows,
        keys,
        [F.desc("Place")],
        number="Number",
        running={"Sum": "Value"},
        previous={"Before": "Value"},
        following={"After": "Value"},
    )
    window = Window.partitionBy(*keys).orderBy(F.desc("Place"))
    expected = rows.select(
        "*",
        F.row_number().over(window).cast("bigint").alias("Number"),
        F.expr("sum(nvl(Value, 0))").over(window).alias("Sum"),
        F.lag("Value").over(window).alias("Before"),
        F.lead("Value").over(window).alias("After"),
    )
    assert_same_table(actual.select(expected.columns), expected)


def test_exact_percentiles_match_full_sort(rows):
    percentiles, groups = (0, 1, 50, 99, 100), {}
    for key, _, value in collect_tuples(rows.filter("Value is not null")):
        groups.setdefault(key, []).append(value)
    expected = {
        (
            key,
            len(values),
            *(
                sorted(values)[max(ceil(p * len(values) / 100), 1) - 1]
                for p in percentiles
            ),
        )
        for key, values in groups.items()
    }
    assert (
        set(collect_tuples(exact_percentiles(rows, ["Key"], "Value", percentiles)))
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(rows, facts, how):
    assert_same_table(
        salted_join(rows, facts, ["Key"], how), rows.join(facts, "Key", how)
    )
    assert_same_table(
        salted_join(rows, facts, ["Key"], how, match_nulls=True),
        null_safe_join(rows, facts, ["Key"], how),
    )


def test_salted_join_distributes_identical_rows_across_partitions(rows, facts):
    joined_df = salted_join(rows.select("Key"), facts, ["Key"])
    partition_sizes = [
        count
        for _, count in collect_tuples(
            joined_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert max(partition_sizes) < ROWS / 4


def test_optimizer_preserves_sort_for_deterministic_salting(rows, facts):
    assert "Arguments: [xxhash64(Key" in get_physical_plan(
        salted_join(rows, facts, ["Key"]).select("Last")
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark, rows, facts):
    def uses_broadcast_join():
        plan = get_physical_plan(Lookup(facts, "Key").attach(rows))
        return "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan

    assert not uses_broadcast_join()
    spark.conf.set("spark.tillroll.broadcastBytes", 1 << 20)
    assert uses_broadcast_join()


def test_lookup_with_precomputed_key_counts_scans_input_once(spark, rows):
    stored_df = materialize(rows)
    lookup = Lookup(stored_df.groupBy("Key").count(), "Key", rows_per_key="count")
    records_read = measure_task_metric(
        spark, "inputRecords", lambda: lookup.attach(stored_df).toArrow()
    )
    assert ROWS <= records_read < 1.5 * ROWS
    assert "_Salt" in get_physical_plan(lookup.attach(stored_df))
    assert_same_table(
        lookup.attach(stored_df), null_safe_join(stored_df, lookup.table, ["Key"])
    )
