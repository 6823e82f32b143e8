"""Order summary tables that are updated incrementally rather than fully recomputed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tillroll import files
from tillroll.maintenance.id_blocks import IdBlockTable
from tillroll.maintenance.journal import JournaledTable
from tillroll.operators import totals as measure
from tillroll.operators.corrections import latest_versions, newest_first
from tillroll.operators.ordered import top_n_per_group
from tillroll.operators.totals import TOTALS_COLUMNS, TOTALS_INPUT_COLUMNS, totals
from tillroll.schema import CLEAN_ORDER_SCHEMA, table_schema
from tillroll.sources.parquet import null_safe_isin, overwrite_partitions
from tillroll.workspace import materialize, scratch_scope

_GROUP_KEY_SCHEMA = table_schema(CustomerRegion=StringType(), YearMonth=StringType())
_LEDGER_SCHEMA = table_schema(
    _GROUP_KEY_SCHEMA,
    StructType([CLEAN_ORDER_SCHEMA[name] for name in TOTALS_INPUT_COLUMNS]),
    ChangedAt=TimestampNTZType(),
    LastChangeID=LongType(),
    Live=BooleanType(),
    Batch=StringType(),
)


class IncrementalSummary:
    """An aggregate table updated per batch, partitioned by a ``period`` derived from its ``keys``.

    Stores both the report's ``measures`` and the exact totals they are derived from.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: StructType,
        measures: Sequence[Column],
        period: Column,
    ):
        self.keys = keys.names
        self._derived = [*measures, period.alias("Period")]
        empty_df = spark.range(0).to(
            table_schema(keys, **dict.fromkeys(TOTALS_COLUMNS, LongType()))
        )
        schema = empty_df.select("*", *self._derived).schema.toNullable()
        self.table = JournaledTable(spark, path, schema, ["Period"])

    def add(self, batch_id: str, deltas: DataFrame) -> None:
        """Merge a batch's totals idempotently, reading and rewriting only the affected periods."""

        def merge_totals(existing, incoming):
            return totals(existing.unionByName(incoming), *self.keys).select(
                "*", *self._derived
            )

        self.table.merge(
            batch_id,
            deltas.select(*self.keys, *TOTALS_COLUMNS, *self._derived),
            merge_totals,
        )

    def totals(self) -> DataFrame:
        """Return the totals for non-empty groups."""
        return (
            self.table.read().filter("RowCount > 0").select(*self.keys, *TOTALS_COLUMNS)
        )

    def report(self) -> DataFrame:
        """Return the measures for non-empty groups."""
        return self.table.read().filter("RowCount > 0").drop(*TOTALS_COLUMNS, "Period")


class MonthlyRollup:
    """Incremental rollup of orders, units, revenue, profit and mean margin by region and month.

    A narrow ledger records each order version's contribution, so that a correction can retract it
    from its old group. Each batch adds a ledger partition without rewriting others. That partition
    takes effect only once the summary commits the batch, so an interrupted batch is never
    partially applied.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        measures = [
            measure.order_count().alias("Orders"),
            measure.units().alias("Units"),
            measure.revenue().alias("Revenue_USD"),
            measure.profit().alias("Profit_USD"),
            measure.average_margin().alias("AvgMargin_Pct"),
        ]
        self._summary = IncrementalSummary(
            spark,
            files.child(base_dir, "summary"),
            _GROUP_KEY_SCHEMA,
            measures,
            period=F.col("YearMonth"),
        )
        self._ledger = IdBlockTable(
            spark, files.child(base_dir, "ledger"), _LEDGER_SCHEMA, ["Batch"]
        )

    def summary(self) -> DataFrame:
        """Return one row for each region and month that has orders."""
        return self._summary.report()

    def build(self, orders: DataFrame) -> None:
        """Build the initial summary from the clean orders. Repeated calls are no-ops."""
        if self._summary.table.begin("build"):
            entries = self._book("build", orders.withColumn("Live", F.lit(True)))
            self._add("build", totals(entries, *_GROUP_KEY_SCHEMA.names))

    def correct(self, batch_id: str, corrections: DataFrame) -> None:
        """Retract corrected orders from their old groups and add them to their new ones."""
        batch_name = f"corrections-{batch_id}"
        if not self._summary.table.begin(batch_name):
            return
        applied = self._summary.table.applied_batches()
        if "build" not in applied:
            raise RuntimeError("Build the summary before correcting it.")

        entries = self._book(batch_name, latest_versions(corrections))
        incoming = entries.filter(F.col("Batch") == batch_name)
        existing = entries.filter(null_safe_isin("Batch", applied)).join(
            incoming, "OrderID", "left_semi"
        )
        self._add(batch_name, _compute_deltas(existing, incoming))

    def _book(self, batch_id: str, versions: DataFrame) -> DataFrame:
        """Write a batch's ledger partition and return all ledger rows in the affected id blocks."""
        ledger = self._ledger
        entries = ledger.with_block(versions.withColumn("Batch", F.lit(batch_id))).to(
            ledger.schema
        )
        partitions = overwrite_partitions(
            ledger.balanced(entries), ledger.path, ledger.partition_by
        )
        return ledger.read().filter(
            null_safe_isin("IdBlock", [block for _, block in partitions])
        )

    def _add(self, batch_id: str, deltas: DataFrame) -> None:
        with scratch_scope(self.spark):
            self._summary.add(batch_id, materialize(deltas))


def _compute_deltas(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return signed totals that add each newly current version and retract the one it replaces."""
    versions = existing.selectExpr("*", "false as IsNew").unionByName(
        incoming.selectExpr("*", "true as IsNew")
    )
    latest_two = top_n_per_group(versions, ["OrderID"], [*newest_first(), "IsNew"], 2)
    is_replaced = F.first("IsNew").over(
        Window.partitionBy("OrderID").orderBy("Position")
    )
    changes = latest_two.withColumn("IsReplaced", is_replaced).filter(
        "IsReplaced and Live"
    )
    signed = totals(
        changes,
        *_GROUP_KEY_SCHEMA.names,
        F.expr("if(Position = 1, 1, -1)").alias("Sign"),
    )
    return signed.withColumns(
        {name: F.expr(f"Sign * {name}") for name in TOTALS_COLUMNS}
    )
