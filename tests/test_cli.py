"""Test the CLI end to end, from generating sample CSV files to running reports."""

import pandas as pd
import pytest

from tests.support import list_data_files, session_settings
from tillroll.cli import commands
from tillroll.cli import main as cli
from tillroll.session import SETTINGS


@pytest.fixture(scope="module", autouse=True)
def command_line_session(spark):
    """Run commands on the test session, applying the CLI settings modifiable at runtime."""
    runtime_conf = {
        key: value for key, value in SETTINGS.items() if spark.conf.isModifiable(key)
    }
    with pytest.MonkeyPatch.context() as patch, session_settings(spark, runtime_conf):
        patch.setattr(cli, "build_session", lambda: spark)
        yield


def run_cli(*args) -> int:
    return cli.main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def lake(tmp_path_factory):
    """Load 1,000 sample orders and return the output directory."""
    lake_dir = tmp_path_factory.mktemp("lake")
    assert run_cli("sample", lake_dir, "--rows", 1000) == 0
    assert run_cli("load", lake_dir / "sample_orders", lake_dir, "--strict") == 0
    return lake_dir


def test_reports_cover_every_sample_order(lake, tmp_path, capsys):
    assert run_cli("report", lake / "sample_orders", lake, "--save", tmp_path) == 0
    regional, monthly = (
        pd.read_parquet(tmp_path / name) for name in ("regional", "monthly")
    )
    assert regional.TotalOrders.sum() == monthly.MonthlyOrders.sum() == 1000
    assert regional.AvgProfitMargin_Pct.between(31, 35).all()
    assert len(pd.read_parquet(tmp_path / "payment_shipping")) == 10
    assert "Middle East" in capsys.readouterr().out


def test_sample_orders_pass_all_checks(lake):
    assert run_cli("check-files", lake / "sample_orders") == 0
    assert run_cli("check-table", lake) == 0


def test_failed_checks_and_bad_input_set_exit_code(tmp_path):
    (tmp_path / "narrow.csv").write_text("OrderID\n1\n")
    assert run_cli("check-files", tmp_path / "narrow.csv") == cli.CHECK_FAILED
    assert run_cli("load", tmp_path / "absent.csv", tmp_path / "out") == cli.BAD_INPUT
    assert run_cli("analyse", tmp_path / "absent", "kpi_summary") == cli.BAD_INPUT
    assert run_cli("catalog", tmp_path / "absent") == cli.BAD_INPUT
    assert (
        run_cli("stream", "deliveries", tmp_path / "one folder", tmp_path / "job")
        == cli.BAD_INPUT
    )


def test_sql_reports_match_dataframe_reports(lake, tmp_path):
    assert run_cli("catalog", lake, "--save", tmp_path, "--show", 0) == 0
    assert (
        run_cli(
            "analyse",
            lake / "partitioned_by_region",
            "monthly_trend",
            "--save",
            tmp_path,
        )
        == 0
    )
    assert pd.read_parquet(tmp_path / "monthly").equals(
        pd.read_parquet(tmp_path / "monthly_trend")
    )


def test_custom_sql_files_run_against_named_table(lake, tmp_path):
    script = tmp_path / "orders.sql"
    script.write_text(
        "-- All orders\nSELECT COUNT(DISTINCT OrderID) AS n FROM retail.facts;\n"
    )
    table_args = ("--database", "retail", "--table", "facts")
    assert (
        run_cli("catalog", lake, *table_args, "--sql", script, "--save", tmp_path) == 0
    )
    assert pd.read_parquet(tmp_path / "orders").n.tolist() == [1000]
    assert run_cli("sync-catalog", *table_args, "--save", tmp_path) == 0
    assert pd.read_parquet(tmp_path / "regions").Change.tolist() == ["kept"] * 5


def test_publishes_datasets_from_stored_table(lake, tmp_path):
    assert run_cli("export", lake / "flat", tmp_path) == 0
    assert run_cli("dashboard", lake / "flat", tmp_path) == 0
    assert run_cli("scan-cost", lake / "sample_orders", lake) == 0
    assert (
        sum(len(pd.read_csv(path)) for path in tmp_path.glob("orders_csv/*.csv"))
        == 1000
    )
    assert pd.read_parquet(tmp_path / "dashboard").TotalOrders.max() == 1000


def test_feed_commands_write_output_tables(awkward_dir, tmp_path):
    feed = f"{awkward_dir}/raw_orders.parquet"
    corrections = f"{awkward_dir}/order_corrections.parquet"
    store = tmp_path / "store"
    table = tmp_path / "table"
    assert run_cli("merge", "orders", feed, store, "--batch", "one") == 0
    assert (
        run_cli("rollup", store, corrections, tmp_path / "rollup", "--batch", "one")
        == 0
    )
    assert run_cli("catalog", store, "--table", "merged", "--save", tmp_path) == 0
    assert run_cli("analyse", store, "monthly_trend", "--save", tmp_path) == 0
    assert pd.read_parquet(tmp_path / "monthly").equals(
        pd.read_parquet(tmp_path / "monthly_trend")
    )
    assert run_cli("backfill", feed, table, "North") == 0
    assert run_cli("compact", table) == 0
    assert run_cli("quarantine", feed, tmp_path) == 0
    assert all(
        list_data_files(tmp_path / name)
        for name in ("store", "rollup", "table", "quarantine")
    )


def test_publishes_tables_after_quality_checks(lake, awkward_dir, tmp_path):
    feed = f"{awkward_dir}/raw_orders.parquet"
    version_dir = tmp_path / "gated/versions/00000001"
    assert run_cli("star", feed, tmp_path / "star", "--batch", "one") == 0
    assert (
        run_cli("publish", lake / "sample_orders", tmp_path / "gated", "--strict") == 0
    )
    assert (
        run_cli("erase", version_dir, "--retention-days", 100, "--save", tmp_path) == 0
    )
    erased_count = pd.read_parquet(tmp_path / "erased").Orders[0]
    assert (
        0
        < erased_count
        == pd.read_parquet(version_dir / "flat").CustomerID.isna().sum()
    )


def test_stream_processes_available_data_and_stops(spark, awkward_dir, tmp_path):
    spark.read.parquet(f"{awkward_dir}/raw_orders.parquet").write.parquet(
        str(tmp_path / "landing")
    )
    save_args = ("--save", tmp_path)
    assert (
        run_cli(
            "stream",
            "regional-sales",
            tmp_path / "landing",
            tmp_path / "job",
            *save_args,
        )
        == 0
    )
    assert run_cli("query", awkward_dir, "regional_sales", *save_args) == 0
    stream_result = pd.read_parquet(tmp_path / "regional-sales")
    assert stream_result.equals(pd.read_parquet(tmp_path / "regional_sales"))


def test_help_lists_every_analysis(capsys):
    with pytest.raises(SystemExit):
        run_cli("analyse", "--help")
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in commands.ANALYSES)
