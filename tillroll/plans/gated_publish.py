"""Write-audit-publish for the clean table, so that a bad load never replaces a good one.

Each load writes a new table version alongside the previous ones. The version is committed by
creating a marker under ``_published`` as the final step, so rejected or interrupted loads are
never visible to readers.
"""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll import files
from tillroll.operators.cleaning import clean_orders
from tillroll.operators.totals import revenue, row_count, totals
from tillroll.plans import etl
from tillroll.schema import CLEAN_ORDER_SCHEMA
from tillroll.sources import parquet
from tillroll.sources.csv_reader import Deliveries, lacking
from tillroll.workspace import scratch_scope

log = logging.getLogger(__name__)

# Columns required in every file for cleaning and for the sales reports.
QUALITY_GATE_COLUMNS = (
    "OrderID",
    "OrderDate",
    "CustomerID",
    "CustomerRegion",
    "ProductCategory",
    "Quantity",
    "DiscountPct",
    "NetSales",
    "Profit",
    "ShippingStatus",
)

# Lineage column holding each order's source file. No column parsed from a header can have this name.
SOURCE_FILE_COLUMN = "_SourceFile"


class RejectedLoadError(ValueError):
    """Raised when a load fails the quality gate. The published table is unchanged."""


def validate_file_headers(deliveries: Deliveries) -> DataFrame:
    """Validate headers, returning ``Accepted`` and ``MissingColumns`` for each ``FileName``."""
    missing_columns = F.array_join(lacking(F.col("Header"), QUALITY_GATE_COLUMNS), ",")
    return (
        deliveries.headers()
        .groupBy("FileName")
        .agg(F.max(missing_columns).alias("MissingColumns"))
        .selectExpr("FileName", "MissingColumns = '' as Accepted", "MissingColumns")
    )


class QualityGatedTable:
    """Numbered versions of the clean table under ``base_dir``, each in both Parquet layouts.

    Every publish attempt stores its per-file validation results under ``files``. This class never
    deletes versions. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self._versions = files.child(base_dir, "versions")
        self._published = files.child(base_dir, "_published")

    def current_dir(self) -> str | None:
        """Return the directory of the latest published version, if there is one."""
        published_versions = files.list_names(self.spark, self._published)
        return (
            files.child(self._versions, published_versions[-1])
            if published_versions
            else None
        )

    def orders(self) -> DataFrame:
        """Return the published orders, or an empty DataFrame if nothing has been published."""
        if version_dir := self.current_dir():
            return parquet.read_flat(self.spark, files.child(version_dir, etl.FLAT_DIR))
        return (
            self.spark.range(0)
            .to(CLEAN_ORDER_SCHEMA)
            .withColumn(SOURCE_FILE_COLUMN, F.lit(""))
        )

    def publish(
        self, deliveries: Deliveries, options: etl.LoadOptions = etl.DEFAULT_OPTIONS
    ) -> None:
        """Publish the clean orders from the accepted files as a new table version.

        Raises :class:`RejectedLoadError` if no valid orders remain, if a layout fails the row count
        check, or if the load is strict and a file is rejected or has parse errors.
        """
        existing_versions = files.list_names(self.spark, self._versions)
        version = f"{int(existing_versions[-1]) + 1 if existing_versions else 1:08}"
        version_dir = files.child(self._versions, version)
        validation_df = parquet.write_flat(
            validate_file_headers(deliveries), files.child(version_dir, "files")
        )
        if rejected_count := validation_df.filter("not Accepted").count():
            reason = (
                f"{rejected_count} files lack required columns; see {version_dir}/files"
            )
            if options.strict:
                raise RejectedLoadError(reason)
            log.warning(reason)

        with scratch_scope(self.spark):
            rows_written = self._write(
                deliveries.among(validation_df.filter("Accepted")), version_dir, options
            )
        if not rows_written:
            raise RejectedLoadError(f"The load in {version_dir} keeps no order.")
        for layout in (etl.FLAT_DIR, etl.BY_REGION_DIR):
            stored_df = parquet.read_parquet(
                self.spark, files.child(version_dir, layout), CLEAN_ORDER_SCHEMA
            )
            if (rows_read := stored_df.count()) != rows_written:
                raise RejectedLoadError(
                    f"{version_dir}/{layout} holds {rows_read} of {rows_written} orders."
                )
        files.create_marker(self.spark, files.child(self._published, version))
        log.info("Published %d orders as %s", rows_written, version_dir)

    def account(self, deliveries: Deliveries) -> DataFrame:
        """Return each file's validation result, loaded and published row counts, and revenue."""
        is_well_formed = F.expr("size(Fields) <= HeaderFields or LikeHeader")
        loaded_df = (
            deliveries.split_lines()
            .groupBy("FileName", "Source")
            .agg((F.count_if(is_well_formed) - 1).alias("BelowHeader"))
            .groupBy("FileName")
            .agg(F.sum("BelowHeader").alias("RowsLoaded"))
        )
        published_df = totals(
            self.orders(), F.col(SOURCE_FILE_COLUMN).alias("FileName")
        ).select(
            "FileName",
            row_count().alias("RowsPublished"),
            revenue().alias("Revenue_USD"),
        )
        delivered_df = validate_file_headers(deliveries).join(
            loaded_df, "FileName", "left"
        )
        return delivered_df.join(published_df, "FileName", "left").fillna(0)

    @staticmethod
    def _write(
        accepted_files: Deliveries, version_dir: str, options: etl.LoadOptions
    ) -> int:
        try:
            lines = etl.read_deliveries(
                accepted_files, files.child(version_dir, etl.PROBLEMS_DIR), options
            )
        except etl.UnreadableInputError as error:
            raise RejectedLoadError(str(error)) from error
        clean_df = clean_orders(
            lines.rows(), "SourceLine", date_format=options.date_format
        )
        output_df = clean_df.withColumn(
            SOURCE_FILE_COLUMN, F.col("SourceLine.FileName")
        ).drop("SourceLine")
        observation = Observation()
        etl.write_layouts(
            output_df.observe(observation, F.count("*").alias("orders")), version_dir
        )
        return observation.get["orders"]
