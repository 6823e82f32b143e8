"""Test merging late, replayed and interrupted batches into stored tables."""

import shutil
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.support import (
    DEFAULT_ORDER,
    Stopped,
    make_clean_df,
    list_data_files,
    make_df,
    collect_sorted_tuples,
    stop,
)
from tillroll import schema
from tillroll.maintenance.rollups import MonthlyRollup, IncrementalSummary
from tillroll.sources.parquet import read_parquet


def corrections(spark, *changes):
    """Build a corrections DataFrame where ``ChangedAt`` increases with ``ChangeID``."""
    defaults = DEFAULT_ORDER | {"IsDeleted": False}
    rows = [
        defaults | row | {"ChangedAt": datetime(2026, 1, row["ChangeID"])}
        for row in changes
    ]
    return make_df(spark, rows, schema.CORRECTION_SCHEMA)


def make_shipping_update(spark, day, status, order_id=1):
    row = {"UpdateID": day, "OrderID": order_id, "ShippingStatus": status}
    return make_df(
        spark,
        [row | {"StatusAt": datetime(2025, 2, day)}],
        schema.SHIPPING_UPDATE_SCHEMA,
    )


def list_block_files(table_dir, block):
    return {
        path for path in list_data_files(table_dir) if f"IdBlock={block}" in path.parts
    }


@pytest.fixture
def rollup(spark, tmp_path):
    """Build a rollup with orders 1, 2 and 3 in January, February and March respectively."""
    monthly_rollup = MonthlyRollup(spark, str(tmp_path))
    monthly_rollup.build(
        make_clean_df(
            spark, *({"OrderDate": f"2025-0{month}-15"} for month in (1, 2, 3))
        )
    )
    return monthly_rollup


def collect_monthly_revenue(rollup):
    return dict(
        collect_sorted_tuples(rollup.summary().select("YearMonth", "Revenue_USD"))
    )


def test_rollup_rewrites_only_changed_partitions(spark, rollup, tmp_path):
    march_files = list_data_files(tmp_path / "summary" / "Period=2025-03")
    corrections_df = corrections(spark, {"ChangeID": 5, "OrderID": 2, "NetSales": 7.0})
    for batch_id in ("move", "move", "same/again"):
        rollup.correct(batch_id, corrections_df)
    assert collect_monthly_revenue(rollup) == {"2025-01": 107.0, "2025-03": 100.0}
    assert (
        march_files
        and list_data_files(tmp_path / "summary" / "Period=2025-03") == march_files
    )


def test_interrupted_rollup_batch_has_no_effect_until_retried(
    spark, rollup, monkeypatch
):
    newer_batch = corrections(spark, {"ChangeID": 5, "OrderID": 1, "NetSales": 5.0})
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(IncrementalSummary, "add", stop)
        rollup.correct("newer", newer_batch)

    rollup.correct(
        "older", corrections(spark, {"ChangeID": 4, "OrderID": 1, "NetSales": 4.0})
    )
    assert collect_monthly_revenue(rollup)["2025-01"] == 4.0
    rollup.correct("newer", newer_batch)
    assert collect_monthly_revenue(rollup)["2025-01"] == 5.0
