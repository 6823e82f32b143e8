"""Test that every query expressible in SQL matches its reference SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import LARGE_SCALE_CONF, session_settings
from tillroll.named_queries import get_named_queries

QUERIES = get_named_queries()

# Approximations, samples and iterative models, tested separately against invariants or brute force.
WITHOUT_SQL = {
    "approx_distinct_customers",
    "approx_frequent_customers",
    "approx_order_value_quantiles",
    "customer_segments",
    "daily_revenue_anomalies",
    "margin_effects",
    "next_purchase_rank",
    "order_value_outliers",
    "product_recommendations",
    "repeat_purchase_model",
    "revenue_forecast",
    "scan_cost_savings",
    "stratified_audit_sample",
    "synthetic_orders_export",
}

# Queries whose SQL file name differs from the query name.
SQL_FILES = {
    "etl_csv_to_parquet": "clean_csv_orders",
    "parquet_write": "clean_orders",
    "parquet_write_partitioned": "clean_orders",
    "stream_feed_monitor": "feed_health",
    "stream_order_deliveries": "order_deliveries",
    "stream_regional_sales": "regional_sales",
    "stream_shipping_state": "shipping_state",
    "stream_weekly_revenue": "weekly_revenue",
}

# These queries sum doubles, so the last decimal place may differ. All others must match exactly.
TOLERANCES = {"discount_response_fit": 1e-9, "price_volume_bridge": 2e-6}

SETUPS = {
    "retail": ("retail_dir", {}),
    "awkward": ("awkward_dir", {"spark.sql.ansi.enabled": False}),
    "huge": ("awkward_dir", LARGE_SCALE_CONF),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=SETUPS)
def runs(request, spark):
    """Yield the data directory and a future for each selected query's result.

    Small queries spend most of their time in planning, so several run concurrently.
    """
    fixture_name, overrides = SETUPS[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    cases = (
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    )
    query_names = [case["name"] for case in cases if case["runs"] == request.param]

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    with session_settings(spark, overrides), ThreadPoolExecutor(4) as pool:
        yield data_dir, {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(WITHOUT_SQL))
def test_query_without_sql_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
