"""Test sketch-based estimates and stratified sampling against exact counts."""

from collections import Counter
from math import ceil, sqrt

import numpy as np
from pyspark.sql import functions as F

from tests.support import assert_same_table, kept_orders, collect_tuples
from tillroll.analytics import distributions, queries
from tillroll.analytics.sampling import stratified_sample
from tillroll.sources.tables import read_clean_feed


def test_approx_distinct_customers_are_within_five_percent_at_every_grain(
    spark, data_dir
):
    customers_by_group = {}
    for order in kept_orders(data_dir).dropna(subset="CustomerID").itertuples():
        region = order.CustomerRegion
        month = order.YearMonth
        for group in [
            ("region_month", region, month),
            ("region", region, None),
            ("month", None, month),
            ("all", None, None),
        ]:
            customers_by_group.setdefault(group, set()).add(order.CustomerID)

    estimates = collect_tuples(queries.approx_distinct_customers(spark, data_dir))
    assert Counter(row[:3] for row in estimates) == Counter(customers_by_group.keys())
    for *group, estimate in estimates:
        exact_count = len(customers_by_group[tuple(group)])
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    orders = kept_orders(data_dir).fillna({"YearMonth": ""})
    estimates = collect_tuples(queries.approx_order_value_quantiles(spark, data_dir))
    assert len(estimates) == 4 * orders.YearMonth.nunique()
    for month, percentile, count, value in estimates:
        values = np.sort(orders.NetSales[orders.YearMonth == (month or "")])
        ranks = np.flatnonzero(values == value) + 1
        assert count == len(values)
        assert np.abs(ranks - percentile * count / 100).min() <= 0.001 * count + 1


def assert_frequent_customers(estimates, pairs):
    counts = Counter(pairs)
    region_sizes = Counter(region for region, _ in pairs)
    reported = {row[:2] for row in estimates}
    assert {
        pair for pair, count in counts.items() if count >= 0.01 * region_sizes[pair[0]]
    } <= reported
    for region, customer, estimate, size in estimates:
        assert size == region_sizes[region]
        assert counts[region, customer] >= 0.005 * size
        assert abs(estimate - counts[region, customer]) <= 0.005 * size


def test_finds_frequent_customers(spark, data_dir):
    orders = kept_orders(data_dir).dropna(subset="CustomerID")
    estimates = collect_tuples(queries.approx_frequent_customers(spark, data_dir))
    assert_frequent_customers(
        estimates, list(zip(orders.CustomerRegion, orders.CustomerID))
    )


def test_finds_frequent_customers_when_cardinality_exceeds_sketch_capacity(spark):
    customer_expr = "case when id % 100 = 0 then 'edge' when id % 3 = 0 then 'hot' else string(id) end"
    orders = spark.range(150_000).selectExpr(
        "'North' as CustomerRegion", f"{customer_expr} CustomerID"
    )
    estimates = collect_tuples(distributions.approx_frequent_customers(orders))
    assert_frequent_customers(estimates, collect_tuples(orders))


def test_stratified_sample_has_exact_size_and_proportional_distribution(
    spark, data_dir
):
    orders = kept_orders(data_dir)
    region_sizes = Counter(orders.CustomerRegion)
    sample = collect_tuples(queries.stratified_audit_sample(spark, data_dir))

    assert Counter(row[1] for row in sample) == {
        key: ceil(n / 100) for key, n in region_sizes.items()
    }
    assert len({row[0] for row in sample}) == len(sample)
    population = set(
        zip(orders.OrderID, orders.CustomerRegion, orders.YearMonth, orders.NetSales)
    )
    for row in sample:
        size = region_sizes[row[1]]
        assert row[:4] in population
        assert row[4:] == (size, size / ceil(size / 100))

    sample_counts = Counter(row[1:3] for row in sample)
    for (region, month), count in Counter(
        zip(orders.CustomerRegion, orders.YearMonth)
    ).items():
        expected = count * ceil(region_sizes[region] / 100) / region_sizes[region]
        assert abs(sample_counts[region, month] - expected) <= 5 * sqrt(expected) + 3


def test_stratified_sample_is_independent_of_row_order_and_partitioning(
    spark, awkward_dir
):
    orders = read_clean_feed(spark, awkward_dir)
    shuffled = orders.repartition(5).sortWithinPartitions(F.desc("OrderID"))
    assert_same_table(
        stratified_sample(shuffled, one_in=4), stratified_sample(orders, one_in=4)
    )
