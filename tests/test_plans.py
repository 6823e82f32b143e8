"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from tests.support import get_physical_plan
from tillroll.analytics import queries as analytics
from tillroll.operators import queries as operators
from tillroll.plans import queries as plans
from tillroll.plans.reporting import REPORTS
from tillroll.plans.scan_cost import REPORT_COLUMNS
from tillroll.quality import queries as quality


def get_scanned_columns(df) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return set(re.findall(r"(\w+):", ",".join(schemas)))


def count_shuffles(df) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", get_physical_plan(df), re.MULTILINE))


def test_cleaning_shuffles_once_with_map_side_deduplication(spark, retail_dir):
    clean_df = operators.clean_orders(spark, retail_dir)
    assert count_shuffles(clean_df) == 1
    assert "row_number(), 1, Partial" in get_physical_plan(clean_df)


def test_pricing_does_not_shuffle(spark, retail_dir):
    assert count_shuffles(operators.price_orders(spark, retail_dir)) == 0


def test_raw_feed_report_prunes_unused_columns(spark, retail_dir):
    assert get_scanned_columns(analytics.payment_shipping(spark, retail_dir)) == {
        *("RowSeq", "OrderID", "Quantity"),
        *("PaymentMethod", "ShippingStatus", "NetSales"),
    }


def test_scan_cost_columns_match_report_read_schemas(spark, awkward_dir):
    stored_df = plans.parquet_write(spark, awkward_dir)
    for name, report in REPORTS.items():
        assert get_scanned_columns(report(stored_df)) == set(REPORT_COLUMNS[name])


def test_region_scan_prunes_partitions_and_columns(spark, awkward_dir):
    pruned_df = plans.region_pruned_scan(spark, awkward_dir)
    assert re.search(
        r"PartitionFilters: \[CustomerRegion#\d+ IN", get_physical_plan(pruned_df)
    )
    assert get_scanned_columns(pruned_df) == {
        "OrderID",
        "OrderDate",
        "NetSales",
        "Profit",
    }


@pytest.mark.parametrize(
    "query",
    [
        analytics.regional_sales,
        analytics.category_profitability,
        analytics.customer_cohort_retention,
        analytics.customer_order_sequence,
        analytics.delivery_lead_times,
        analytics.return_rates,
        quality.amount_reconciliation,
        quality.correction_impact,
        quality.suspected_double_orders,
    ],
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partitions(
    spark, awkward_dir, query
):
    plan = get_physical_plan(query(spark, awkward_dir))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition", plan
    )
