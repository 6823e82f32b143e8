"""Track shipping state from status updates that may be duplicated, late or out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, TimestampNTZType

from tillroll.maintenance.id_blocks import IdBlockTable
from tillroll.maintenance.seen_keys import SeenKeyStore
from tillroll.operators import cleaning
from tillroll.operators.joins import salted_join
from tillroll.operators.ordered import first_per_group
from tillroll.operators.shipping import OPEN_STATUSES, delivery_scans, usable_updates
from tillroll.schema import RAW_ORDER_SCHEMA, SHIPPING_UPDATE_SCHEMA, table_schema
from tillroll.streaming.job import StreamJob, read_parquet_stream
from tillroll.workspace import materialize


class ShippingState(StreamJob):
    """Tracks each order's latest status, first status timestamp and update count.

    Each batch appends the new state of the orders it affects and rewrites nothing. An order can
    therefore have several rows until the next compaction; the one with most ``Updates`` is current.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = table_schema(
            OrderID=LongType(),
            ShippingStatus=StringType(),
            StatusAt=TimestampNTZType(),
            UpdateID=LongType(),
            FirstStatusAt=TimestampNTZType(),
            Updates=LongType(),
            Batch=StringType(),
        )
        self.table = IdBlockTable(spark, self.table_path, schema)
        self._seen = SeenKeyStore(spark, self.seen_path, ["OrderID", "UpdateID"])

    def changes(self, updates_dir: str) -> DataFrame:
        updates = read_parquet_stream(self.spark, updates_dir, SHIPPING_UPDATE_SCHEMA)
        return usable_updates(updates).drop("ReceivedAt")

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        if not self.table.begin(batch_id):
            return
        new_updates = self._seen.first_arrivals(batch_id, batch_df, ["StatusAt"])
        existing_df = self.table.read_blocks(self.table.blocks_of(new_updates)).filter(
            F.col("Batch") != batch_id
        )
        affected_df = existing_df.join(
            new_updates.select("OrderID").distinct(), "OrderID", "left_semi"
        )
        previous_states = self._current(affected_df).drop("Batch", "IdBlock")
        updated_states = (
            previous_states.unionByName(
                new_updates.selectExpr(
                    "*", "StatusAt as FirstStatusAt", "1L as Updates"
                )
            )
            .groupBy("OrderID")
            .agg(
                F.expr("max(struct(StatusAt, UpdateID, ShippingStatus)) as Newest"),
                F.expr("min(FirstStatusAt) as FirstStatusAt"),
                F.expr("sum(Updates) as Updates"),
            )
        )
        self.table.append(
            updated_states.select("*", "Newest.*", F.lit(batch_id).alias("Batch"))
        )
        self.table.record(batch_id)

    def compact(self, max_files: int = 16) -> None:
        self.table.compact(max_files, self._current)
        self._seen.table.compact(max_files)

    def result(self) -> DataFrame:
        return self._current(self.table.read()).drop("Batch", "IdBlock")

    @staticmethod
    def _current(states: DataFrame) -> DataFrame:
        return first_per_group(states, ["OrderID"], [F.desc("Updates")])


class OrderDeliveries(StreamJob):
    """Tracks which open orders were reported delivered within 14 days of being placed.

    A stream-stream join would either drop late updates by watermark or need unbounded state, so
    the streams are joined through the table instead. Each batch appends the current state of the
    affected orders, plus any delivery scans whose order has not arrived yet (null ``RowSeq``).
    An order's row with the earliest ``DeliveredAt`` is current. Compaction drops superseded rows
    and scans that have been matched.
    """

    PROMISED_DAYS = 14
    _ORDER = ("OrderID", "RowSeq", "CustomerRegion", "OrderDate", "IsOpen")

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = table_schema(
            OrderID=LongType(),
            RowSeq=LongType(),
            CustomerRegion=StringType(),
            OrderDate=TimestampNTZType(),
            IsOpen=BooleanType(),
            StatusAt=TimestampNTZType(),
            DeliveredAt=TimestampNTZType(),
        )
        self.table = IdBlockTable(spark, self.table_path, schema)

    def changes(self, feed_dir: str, updates_dir: str) -> DataFrame:
        feed = read_parquet_stream(self.spark, feed_dir, RAW_ORDER_SCHEMA)
        updates = read_parquet_stream(self.spark, updates_dir, SHIPPING_UPDATE_SCHEMA)
        is_open = F.col("ShippingStatus").isin(*OPEN_STATUSES) & F.isnotnull(
            "OrderDate"
        )
        orders = (
            cleaning.standardise_orders(feed.filter("OrderID is not null"))
            .withColumn("IsOpen", cleaning.is_valid() & is_open)
            .select(*self._ORDER)
        )
        return orders.unionByName(delivery_scans(updates), allowMissingColumns=True)

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        if not self.table.begin(batch_id):
            return
        incoming_df = materialize(batch_df, self.spark)
        existing_df = self.table.read_blocks(self.table.blocks_of(incoming_df))
        affected_df = existing_df.join(
            incoming_df.select("OrderID").distinct(), "OrderID", "left_semi"
        )
        combined_df = affected_df.unionByName(
            incoming_df.withColumn("IsNew", F.lit(True)), allowMissingColumns=True
        )
        orders = materialize(self._orders(combined_df))
        scans = combined_df.filter("RowSeq is null").select(
            "OrderID", "StatusAt", "IsNew"
        )
        is_on_time = f"StatusAt between OrderDate and OrderDate + interval {self.PROMISED_DAYS} days"
        joined_scans = (
            salted_join(scans, orders, ["OrderID"], "left")
            .filter("RowSeq is not null or IsNew")
            .selectExpr(
                *self._ORDER,
                "if(RowSeq is null, StatusAt, null) as StatusAt",
                f"if({is_on_time}, StatusAt, null) as DeliveredAt",
            )
        )
        self.table.append(
            orders.unionByName(joined_scans, allowMissingColumns=True)
            .groupBy(*self._ORDER, "StatusAt")
            .agg(F.min("DeliveredAt").alias("DeliveredAt"))
        )
        self.table.record(batch_id)

    def compact(self, max_files: int = 16) -> None:
        def drop_superseded_rows(df: DataFrame) -> DataFrame:
            orders = self._orders(df)
            unmatched_scans = df.join(orders, "OrderID", "left_anti").distinct()
            return unmatched_scans.unionByName(orders, allowMissingColumns=True)

        self.table.compact(max_files, drop_superseded_rows)

    def result(self) -> DataFrame:
        return (
            self._orders(self.table.read())
            .filter("IsOpen")
            .selectExpr(
                "OrderID",
                "CustomerRegion",
                "OrderDate",
                "DeliveredAt",
                "DeliveredAt is not null as Confirmed",
            )
        )

    @classmethod
    def _orders(cls, df: DataFrame) -> DataFrame:
        versions = df.filter("RowSeq is not null").select(*cls._ORDER, "DeliveredAt")
        return first_per_group(
            versions, ["OrderID"], ["RowSeq", F.asc_nulls_last("DeliveredAt")]
        )
