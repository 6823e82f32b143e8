"""Full-load ETL: read CSV deliveries and write the clean table in both Parquet layouts."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll import files
from tillroll.operators import cleaning
from tillroll.sources import parquet
from tillroll.sources.csv_reader import Deliveries
from tillroll.sources.csv_values import MISSING_TOKENS, DataLines, parse_lines
from tillroll.workspace import scratch_scope

log = logging.getLogger(__name__)

# Datasets that a load writes under its output directory. Nothing else there is modified.
FLAT_DIR = "flat"
BY_REGION_DIR = "partitioned_by_region"
PROBLEMS_DIR = "problems"

# Stored in the flat table's directory, which is overwritten first, so a stale marker cannot remain.
_LAYOUTS_COMPLETE_MARKER = "_BOTH_LAYOUTS"


class UnreadableInputError(ValueError):
    """Raised when a strict load encounters files, values or lines that it cannot parse."""


@dataclass(frozen=True)
class LoadOptions:
    """Options for reading CSV deliveries.

    ``strict`` fails the load on any malformed file, unparseable value or line with too many fields,
    before the tables are overwritten. ``missing_tokens`` are the strings read as null.
    ``date_format`` is a Spark pattern for non-ISO dates. ``multi_line`` allows quoted line breaks.
    """

    strict: bool = False
    missing_tokens: Sequence[str] = MISSING_TOKENS
    date_format: str | None = None
    multi_line: bool = False


DEFAULT_OPTIONS = LoadOptions()


@dataclass(frozen=True)
class EtlRun:
    """The result of an ETL run: the published clean table and its audit row counts."""

    orders: DataFrame
    rows_loaded: int
    duplicates_removed: int
    invalid_removed: int
    rows_kept: int

    def audit(self) -> DataFrame:
        """Return the audit counts as one row. ``RowsLoaded`` is the sum of the other three."""
        counts = {
            "RowsLoaded": self.rows_loaded,
            "DuplicatesRemoved": self.duplicates_removed,
            "InvalidRemoved": self.invalid_removed,
            "RowsKept": self.rows_kept,
        }
        single_row_df = self.orders.sparkSession.range(0, 1, numPartitions=1)
        return single_row_df.selectExpr(
            *(f"{count}L as {name}" for name, count in counts.items())
        )


def read_deliveries(
    deliveries: Deliveries, errors_path: str, options: LoadOptions = DEFAULT_OPTIONS
) -> DataLines:
    """Parse the files in one scan, keeping all columns, and write errors to ``errors_path``.

    If there are errors, log a summary, or raise :class:`UnreadableInputError` in strict mode.
    """
    extra_columns = deliveries.extra_columns()
    parsed_df = parse_lines(
        deliveries, extra_columns, options.missing_tokens, options.date_format
    )
    lines = DataLines.store(parsed_df, deliveries.header_count)
    errors_df = lines.problems()
    if deliveries.faulty_files:
        errors_df = errors_df.unionByName(deliveries.file_problems())
    parquet.write_flat(errors_df.hint("rebalance"), errors_path)
    if deliveries.faulty_files or lines.unreadable_values or lines.overlong_lines:
        summary = (
            f"{deliveries.faulty_files} faulty files, {lines.unreadable_values} unreadable values "
            f"and {lines.overlong_lines} overlong lines; see {errors_path}"
        )
        if options.strict:
            raise UnreadableInputError(summary)
        log.warning(summary)
    return lines


def load_csv(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataLines:
    """Parse the files at ``csv_path`` and write an error report under ``output_dir``.

    Raises ``FileNotFoundError`` if there is nothing at ``csv_path``.
    """
    deliveries = Deliveries.from_path(spark, csv_path, options.multi_line)
    return read_deliveries(deliveries, files.child(output_dir, PROBLEMS_DIR), options)


def write_layouts(orders: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the flat and partitioned tables with ``orders`` and return the flat table."""
    flat_df = parquet.write_flat(orders, files.child(output_dir, FLAT_DIR))
    parquet.copy_by_region(flat_df, files.child(output_dir, BY_REGION_DIR))
    files.create_marker(
        orders.sparkSession, files.child(output_dir, FLAT_DIR, _LAYOUTS_COMPLETE_MARKER)
    )
    return flat_df


def has_both_layouts(spark: SparkSession, output_dir: str) -> bool:
    """Return whether the last :func:`write_layouts` call for ``output_dir`` completed."""
    layout_paths = [
        files.child(output_dir, layout) for layout in (FLAT_DIR, BY_REGION_DIR)
    ]
    has_marker = files.exists(
        spark, files.child(layout_paths[0], _LAYOUTS_COMPLETE_MARKER)
    )
    return has_marker and all(
        files.is_write_complete(spark, path) for path in layout_paths
    )


def run_etl(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> EtlRun:
    """Load, clean and publish the orders, overwriting the output of any previous run.

    Deduplication keeps the first row by file path under ``csv_path``, then by line. Counts are
    observed in the final stage of each write, where Spark does not double-count retried tasks.
    """
    observation = Observation()
    with scratch_scope(spark):
        lines = load_csv(spark, csv_path, output_dir, options)
        deduped_df = cleaning.dedupe_orders(lines.rows(), "SourceLine")
        if parquet.has_data(spark, files.child(output_dir, FLAT_DIR)):
            parquet.validate_region_partition_names(
                cleaning.filter_valid_orders(deduped_df)
            )
        observed_df = deduped_df.observe(
            observation,
            F.count("*").alias("orders"),
            F.count_if(cleaning.is_valid()).alias("kept"),
        )
        standardised_df = cleaning.standardise_orders(
            observed_df, date_format=options.date_format
        )
        orders = write_layouts(
            cleaning.filter_valid_orders(standardised_df).drop("SourceLine"), output_dir
        )

    distinct_count = observation.get["orders"]
    valid_count = observation.get["kept"]
    audit_counts = (
        lines.row_count,
        lines.row_count - distinct_count,
        distinct_count - valid_count,
        valid_count,
    )
    log.info(
        "Loaded %d rows, removed %d duplicates and %d invalid orders, kept %d",
        *audit_counts,
    )
    return EtlRun(orders, *audit_counts)


def get_or_build_clean_orders(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Return the flat clean table, running the ETL first if its output is missing or incomplete."""
    if has_both_layouts(spark, output_dir):
        return parquet.read_flat(spark, files.child(output_dir, FLAT_DIR))
    return run_etl(spark, csv_path, output_dir, options).orders
