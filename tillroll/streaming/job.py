"""Shared streaming job infrastructure: sources, checkpointing and exactly-once writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillroll import files
from tillroll.workspace import scratch_scope

_BATCHES_PER_COMPACTION = 32


def read_parquet_stream(
    spark: SparkSession, landing_dir: str, schema: StructType
) -> DataFrame:
    """Stream the Parquet files in ``landing_dir`` with ``schema``, reading each file once."""
    return spark.readStream.schema(schema).parquet(landing_dir)


class StreamJob(ABC):
    """Base class for jobs that merge each micro-batch into a table under ``output_dir``.

    After a restart, Spark's checkpoint replays a batch with the same ID and rows, and the table
    applies each ID only once. The checkpoint and table must stay together, so both are under
    ``output_dir``.

    Per-order state is also kept there, in append-only tables that are compacted periodically,
    rather than in Spark's state store.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.table_path = files.child(output_dir, "table")
        self.seen_path = files.child(output_dir, "seen")
        self._checkpoint = files.child(output_dir, "checkpoint")

    @abstractmethod
    def changes(self, *landing_dirs: str) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`store`."""

    @abstractmethod
    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        """Merge one micro-batch into the table."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the table."""

    def compact(self, max_files: int = 16) -> None:
        """Compact appended files in partitions that have more than ``max_files`` files."""

    def start(self, *landing_dirs: str, every: str | None = None) -> StreamingQuery:
        """Start the query with ``every`` as the trigger interval, e.g. ``"5 minutes"``.

        Without an interval, the query processes all available input and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.changes(*landing_dirs)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self._checkpoint)
            .foreachBatch(self._store_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *landing_dirs: str) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(*landing_dirs).awaitTermination()

    def _store_batch(self, batch_df: DataFrame, batch_number: int) -> None:
        with scratch_scope(self.spark):
            self.store(f"batch-{batch_number}", batch_df)
            if (batch_number + 1) % _BATCHES_PER_COMPACTION == 0:
                self.compact()
