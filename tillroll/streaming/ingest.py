"""Ingest CSV files into the clean table as they land."""

from pyspark.sql import DataFrame, SparkSession

from tillroll import files
from tillroll.maintenance.order_store import OrderStore
from tillroll.plans.etl import (
    DEFAULT_OPTIONS,
    PROBLEMS_DIR,
    LoadOptions,
    read_deliveries,
)
from tillroll.sources.catalog import OrdersTable
from tillroll.sources.csv_reader import Deliveries
from tillroll.sources.parquet import BINARY_FILE_SCHEMA
from tillroll.streaming.job import StreamJob


class CsvIngest(StreamJob):
    """Loads the cleaned orders of each new CSV file, including extra columns, into an order store.

    Deduplication keeps the first record by file name and line regardless of arrival order, so the
    table matches a full load of the same files. Files must appear atomically, e.g. via a rename.
    If ``catalog`` is given, each batch's new columns and partitions are registered with it.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        options: LoadOptions = DEFAULT_OPTIONS,
        catalog: OrdersTable | None = None,
        files_per_batch: int = 10_000,
    ):
        super().__init__(spark, output_dir)
        self.orders = OrderStore(spark, self.table_path)
        self._options = options
        self._catalog = catalog
        self._files_per_batch = files_per_batch
        self._problems_path = files.child(output_dir, PROBLEMS_DIR)
        self._update_catalog()

    def changes(self, csv_dir: str) -> DataFrame:
        """Stream only the file paths. Each batch reads its files the same way as a full load."""
        self._csv_dir = csv_dir
        reader = self.spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
        rate_limited_reader = reader.options(
            recursiveFileLookup=True, maxFilesPerTrigger=self._files_per_batch
        )
        return rate_limited_reader.load(csv_dir).select("path")

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        if new_paths := [row.path for row in batch_df.collect()]:
            options = self._options
            deliveries = Deliveries.from_path(
                self.spark, self._csv_dir, options.multi_line, new_paths
            )
            problems_path = files.child(self._problems_path, f"Batch={batch_id}")
            raw_orders = read_deliveries(deliveries, problems_path, options).rows()
            extra_columns = {
                name: column
                for name, column in deliveries.extra_columns().items()
                if name
            }
            self.orders.load(batch_id, raw_orders, extra_columns, options.date_format)
            self._update_catalog()

    def compact(self, max_files: int = 16) -> None:
        self.orders.compact(max_files)

    def result(self) -> DataFrame:
        return self.orders.orders()

    def problems(self) -> DataFrame:
        """Return the invalid files, overlong lines and unparseable values of all batches so far."""
        return self.spark.read.parquet(self._problems_path)

    def _update_catalog(self) -> None:
        if self._catalog:
            self.orders.declare(self._catalog)
