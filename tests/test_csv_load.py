"""Test CSV ingestion. All input data, including the corrupt records, is synthetic."""

import csv
import gzip
from datetime import datetime

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from tests.support import (
    Stopped,
    assert_same_table,
    list_data_files,
    session_settings,
    collect_sorted_tuples,
    stop,
    measure_task_metric,
    collect_tuples,
)
from tillroll.plans import etl, reporting
from tillroll.plans.etl import LoadOptions, UnreadableInputError
from tillroll.plans.scan_cost import REPORT_COLUMNS, estimate_scan_costs
from tillroll.schema import CLEAN_COLUMNS
from tillroll.sources import parquet
from tillroll.sources.csv_archive import restore_files
from tillroll.sources.csv_files import CsvFiles
from tillroll.sources.tables import read_table

HEADER = "OrderID,OrderDate,CustomerRegion,Quantity,NetSales,Profit"


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    return input_dir


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def run(spark, inbox, out):
    return lambda **options: etl.run_etl(
        spark, str(inbox), str(out), LoadOptions(**options)
    )


def write_csv_file(path, *lines, header=HEADER):
    path.write_text("\n".join([header, *lines, ""]), encoding="utf-8")


def test_missing_input_path_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        etl.run_etl(spark, str(tmp_path / "absent.csv"), str(tmp_path / "out"))


def test_parses_each_file_with_its_own_header(spark, inbox, out, run):
    (inbox / "a.csv").write_bytes(
        f"\ufeff{HEADER}\r\n1,2025-01-02,A/B,2.0,10,4\r\n".encode()
    )
    with gzip.open(inbox / "b.csv.gz", "wt") as gzip_file:
        gzip_file.write(
            '\nNotes,NetSales,Quantity,OrderID\nlate,99,9,1\n"a, ""b""",20,1,2\n,5,0,3\n'
        )

    result = run()

    assert collect_sorted_tuples(
        result.orders.select("OrderID", "CustomerRegion", "NetSales", "Notes")
    ) == [
        (1, "A/B", 10.0, None),
        (2, None, 20.0, 'a, "b"'),
    ]
    assert collect_tuples(result.audit()) == [(4, 1, 1, 2)]
    partitioned_df = parquet.read_parquet(
        spark, str(out / etl.BY_REGION_DIR), result.orders.schema
    )
    assert_same_table(partitioned_df, result.orders)
    footers = [pq.read_metadata(out / path) for path in list_data_files(out)]
    assert {f.row_group(0).column(0).compression for f in footers if f.num_rows} == {
        "SNAPPY"
    }


def test_deduplication_keeps_first_occurrence_across_file_splits(spark, inbox, run):
    write_csv_file(
        inbox / "big.csv", *(f"{n % 500},2025-01-02,A,{n + 1},1,1" for n in range(5000))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 9000}):
        result = run()
    assert collect_sorted_tuples(result.orders.select("OrderID", "Quantity")) == [
        (n, n + 1) for n in range(500)
    ]
    assert result.rows_loaded == 5000


def test_retried_tasks_are_counted_once(spark, inbox, run, monkeypatch):
    def fail_after_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("The executor is lost.")

    def flaky_write(df, path, write=parquet.write_flat):
        return write(df.mapInArrow(fail_after_first_attempt, df.schema), path)

    monkeypatch.setattr(parquet, "write_flat", flaky_write)
    write_csv_file(
        inbox / "a.csv", *(f"{n % 10},2025-01-02,A,{n},1,1" for n in range(30))
    )
    result = run()
    assert collect_tuples(result.audit()) == [(30, 20, 1, 9)]
    assert result.orders.count() == 9


def test_rerun_overwrites_both_layouts_and_preserves_other_files(
    spark, inbox, out, run
):
    write_csv_file(inbox / "a.csv", "1,2025-01-02,Old,1,10,4")
    run()
    (out / "notes.txt").write_text("keep")
    write_csv_file(inbox / "a.csv", "2,2025-01-02,New,1,10,4")
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        result = run()

    partitioned_df = parquet.read_by_region(spark, str(out / etl.BY_REGION_DIR))
    assert (
        collect_tuples(result.orders.select("OrderID"))
        == collect_tuples(partitioned_df.select("OrderID"))
        == [(2,)]
    )
    assert (out / "notes.txt").exists()


def test_parse_errors_are_reported_and_fail_strict_load(spark, inbox, out, run):
    write_csv_file(
        inbox / "a.csv",
        "1,soon,A,1,10,$4",
        "2,2025-01-02,A,1,10,4,spare",
        "3,N/A,A,1,10",
    )
    with pytest.raises(
        UnreadableInputError, match="2 unreadable values and 1 overlong lines"
    ):
        run(strict=True)

    assert not (out / etl.FLAT_DIR).exists()
    assert collect_sorted_tuples(
        parquet.read_flat(spark, str(out / etl.PROBLEMS_DIR))
    ) == [
        ("a.csv", "overlong_line", None, "2,2025-01-02,A,1,10,4,spare"),
        ("a.csv", "unreadable_value", "OrderDate", "soon"),
        ("a.csv", "unreadable_value", "Profit", "$4"),
    ]


def test_repeated_header_is_parsed_as_row_with_null_id(inbox, run, caplog):
    write_csv_file(
        inbox / "a.csv", "1,2025-01-02,A,1,10,4", HEADER, ",2025-01-02,A,1,10,4"
    )
    assert collect_tuples(run().audit()) == [(3, 1, 1, 1)]
    assert "5 unreadable values and 0 overlong lines" in caplog.text

    write_csv_file(
        inbox / "a.csv", ",2025-01-02,A,1,10,4", HEADER, "1,2025-01-02,A,1,10,4"
    )
    assert collect_tuples(run().audit()) == [(3, 1, 0, 2)]


def test_missing_tokens_and_date_format_are_configurable(inbox, run):
    write_csv_file(inbox / "a.csv", "1,31/01/2025,NA,1,10,-")
    result = run(strict=True, missing_tokens=["-"], date_format="dd/MM/yyyy")
    assert collect_tuples(
        result.orders.select("OrderDate", "CustomerRegion", "Profit")
    ) == [(datetime(2025, 1, 31), "NA", None)]


def test_multi_line_option_allows_quoted_newlines(inbox, run):
    notes = [
        "two\nlines",
        ' say "hi",\n\nback\\',
        "plain",
        "#" + "long " * 20_000,
        "last\n",
    ] * 3
    with open(inbox / "a.csv", "w", newline="") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerow(["OrderID", "Quantity", "NetSales", "Notes"])
        writer.writerows(
            [[], *([order_id, 1, 10, note] for order_id, note in enumerate(notes))]
        )
    result = run(strict=True, multi_line=True)
    assert collect_sorted_tuples(result.orders.select("OrderID", "Notes")) == list(
        enumerate(notes)
    )


def test_multipart_input_matches_single_part_input(spark, awkward_dir, tmp_path):
    archive = read_table(spark, awkward_dir, "order_csv_lines")
    single_part, multipart = (
        etl.run_etl(
            spark,
            restore_files(archive, str(tmp_path / f"in{size}"), lines_per_part=size),
            str(tmp_path / f"out{size}"),
        )
        for size in (1000, 30)
    )
    assert_same_table(multipart.orders, single_part.orders)
    assert_same_table(multipart.audit(), single_part.audit())


def test_run_reports_builds_table_only_if_missing_or_incomplete(spark, inbox, out):
    def get_report_regions():
        reports = reporting.run_reports(spark, str(inbox), str(out))
        return [row.CustomerRegion for row in reports["regional"].collect()]

    write_csv_file(inbox / "a.csv", "1,2025-01-02,Old,1,10,4")
    assert get_report_regions() == ["Old"]
    original_files = list_data_files(out)

    write_csv_file(inbox / "a.csv", "1,2025-01-02,New,1,10,4")
    assert get_report_regions() == ["Old"]
    assert list_data_files(out) == original_files

    (out / etl.FLAT_DIR / "_SUCCESS").unlink()
    assert get_report_regions() == ["New"]


def test_recovers_from_failure_between_layout_writes(
    spark, inbox, out, run, monkeypatch
):
    write_csv_file(inbox / "a.csv", "1,2025-01-02,Old,1,10,4")
    run()
    write_csv_file(inbox / "a.csv", "1,2025-01-02,New,1,10,4")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(parquet, "write_by_region", stop)
        run()

    reporting.run_reports(spark, str(inbox), str(out))
    partitioned_df = parquet.read_by_region(
        spark, str(out / etl.BY_REGION_DIR), columns=["CustomerRegion"]
    )
    assert collect_tuples(partitioned_df) == [("New",)]


@pytest.mark.parametrize("parent", ["x", "y y/z%", "year=2025"])
def test_date_subdirectories_sort_by_name_under_any_parent(
    spark, tmp_path, out, parent
):
    for day in (1, 2, 3):
        (day_dir := tmp_path / parent / f"2025-01-0{day}").mkdir(parents=True)
        write_csv_file(day_dir / "orders.csv", f"1,2025-01-02,A,1,{day}00,bad")
    for path in (tmp_path / parent, tmp_path / parent / "2025-*"):
        assert collect_tuples(
            etl.run_etl(spark, str(path), str(out)).orders.select("NetSales")
        ) == [(100,)]
        file_names = parquet.read_flat(spark, str(out / etl.PROBLEMS_DIR)).select(
            "FileName"
        )
        assert collect_sorted_tuples(file_names) == [
            (f"2025-01-0{day}/orders.csv",) for day in (1, 2, 3)
        ]


def test_detects_header_beyond_first_split(spark, inbox, run):
    write_csv_file(
        inbox / "a.csv", "1,2025-01-02,A,1,10,4", header="\n" * 5000 + HEADER
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        assert collect_tuples(run(strict=True).audit()) == [(1, 0, 0, 1)]


def test_detects_each_header_when_files_share_a_partition(spark, inbox, run):
    for order_id in range(5):
        write_csv_file(inbox / f"{order_id}.csv", f"{order_id},2025-01-02,A,1,10,4")
    (inbox / "without a line end.csv").write_text(HEADER)
    with session_settings(spark, {"spark.sql.files.maxPartitionNum": 1}):
        assert collect_tuples(run(strict=True).audit()) == [(5, 0, 0, 5)]
        assert spark.conf.get("spark.sql.files.maxPartitionNum") == "1"


@pytest.mark.parametrize("multi_line", [False, True])
def test_header_scan_stops_after_header_of_any_length(spark, inbox, multi_line):
    long_header = f"{HEADER},{'x' * 20_000}"
    write_csv_file(
        inbox / "a.csv", *["1,2025-01-02,A,1,10,4"] * 20_000, header=long_header
    )
    (inbox / "blank.csv").write_text("\n\n")
    headers = (
        CsvFiles(spark, str(inbox), multi_line)
        .first_lines()
        .select("FileName", "HeaderText")
    )
    assert 1 <= measure_task_metric(spark, "inputRecords", headers.collect) < 10
    assert collect_sorted_tuples(headers) == [
        ("a.csv", long_header),
        ("blank.csv", None),
    ]


def test_preserves_quoted_carriage_return(inbox, run):
    (inbox / "a.csv").write_bytes(
        f'{HEADER}\r\n1,2025-01-02,"A\rB",1,10,4\r\n'.encode()
    )
    assert collect_tuples(
        run(strict=True).orders.select("CustomerRegion", "Profit")
    ) == [("A\rB", 4.0)]


def test_strict_load_reports_invalid_files_and_preserves_existing_table(
    spark, inbox, out, run
):
    write_csv_file(inbox / "a.csv", "1,2025-01-02,A,1,10,4")
    (inbox / "_SUCCESS").touch()
    run(strict=True)
    original_files = list_data_files(out / etl.FLAT_DIR) | list_data_files(
        out / etl.BY_REGION_DIR
    )

    (inbox / "sub").mkdir()
    write_csv_file(inbox / "sub" / "_late.csv", "2,2025-01-02,A,1,10,4")
    write_csv_file(inbox / "narrow.csv", "3,10", header="OrderID,NetSales")
    write_csv_file(
        inbox / "semicolons.csv", "4;1;10", header="OrderID;Quantity;NetSales"
    )
    with pytest.raises(UnreadableInputError, match="3 faulty files"):
        run(strict=True)

    assert (
        list_data_files(out / etl.FLAT_DIR) | list_data_files(out / etl.BY_REGION_DIR)
        == original_files
    )
    assert collect_sorted_tuples(
        parquet.read_flat(spark, str(out / etl.PROBLEMS_DIR))
    ) == [
        ("narrow.csv", "missing_column", "Quantity", "OrderID,NetSales"),
        ("semicolons.csv", "no_header", None, "OrderID;Quantity;NetSales"),
        ("sub/_late.csv", "hidden_file", None, None),
    ]
    assert tuple(run().orders.columns) == CLEAN_COLUMNS


def test_overlong_partition_value_is_reported_before_overwrite(inbox, out, run):
    write_csv_file(inbox / "a.csv", f"1,2025-01-02,{'x' * 240},1,10,4")
    run()
    original_files = list_data_files(out / etl.FLAT_DIR) | list_data_files(
        out / etl.BY_REGION_DIR
    )
    write_csv_file(inbox / "a.csv", f"1,2025-01-02,{'a/' * 61},1,10,4")
    with pytest.raises(ValueError, match="too long.*a/a/"):
        run()
    assert (
        list_data_files(out / etl.FLAT_DIR) | list_data_files(out / etl.BY_REGION_DIR)
        == original_files
    )


def test_scan_costs_match_file_metadata(spark, retail_dir, inbox, out, run):
    restore_files(read_table(spark, retail_dir, "order_csv_lines"), str(inbox))
    run()

    def get_scan_bytes(directory, columns):
        footers = [
            pq.read_metadata(directory / path) for path in list_data_files(directory)
        ]
        row_groups = [
            footer.row_group(n)
            for footer in footers
            for n in range(footer.num_row_groups)
        ]
        chunks = [
            group.column(n) for group in row_groups for n in range(group.num_columns)
        ]
        chunk_sizes = [
            c.total_compressed_size for c in chunks if c.path_in_schema in columns
        ]
        return sum(chunk_sizes) + sum(footer.serialized_size for footer in footers)

    costs = {
        row[:3]: row
        for row in estimate_scan_costs(spark, str(inbox), str(out)).collect()
    }
    for report, columns in REPORT_COLUMNS.items():
        all_regions = costs[report, "all_regions", None]
        one_region = costs[report, "one_region", "Coral-Rim"]
        assert all_regions.CsvBytes == sum(
            path.stat().st_size for path in inbox.rglob("part-*")
        )
        assert (
            all_regions.FlatBytes
            == one_region.FlatBytes
            == get_scan_bytes(out / etl.FLAT_DIR, columns)
        )
        assert all_regions.PartitionedBytes == get_scan_bytes(
            out / etl.BY_REGION_DIR, columns
        )
        region_dir = out / etl.BY_REGION_DIR / "CustomerRegion=Coral-Rim"
        assert one_region.PartitionedBytes == get_scan_bytes(region_dir, columns)
        assert one_region.MeetsTarget


def test_flat_table_is_readable_by_pandas(inbox, out, run):
    write_csv_file(inbox / "a.csv", "1,2025-01-02 03:04:05,A,1,10,4")
    run()
    table = pd.read_parquet(out / etl.FLAT_DIR)
    assert tuple(table.columns) == CLEAN_COLUMNS
    assert table.OrderDate[0] == datetime(2025, 1, 2, 3, 4, 5)
