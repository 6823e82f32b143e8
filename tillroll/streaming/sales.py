"""Streaming aggregations over the order feed, which must arrive in source order."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from tillroll.analytics.sales import regional_measures, regional_sales
from tillroll.functions.dates import to_day
from tillroll.maintenance.rollups import IncrementalSummary
from tillroll.maintenance.seen_keys import SeenKeyStore
from tillroll.operators import cleaning
from tillroll.operators.totals import revenue, row_count, totals, units
from tillroll.schema import RAW_ORDER_SCHEMA, table_schema
from tillroll.sources.parquet import read_flat, write_flat
from tillroll.streaming.job import StreamJob, read_parquet_stream
from tillroll.workspace import materialize


class _StreamingSummary(StreamJob):
    """Incrementally updates a summary table with each batch's deduplicated, cleaned orders."""

    columns: tuple[str, ...]
    summary: IncrementalSummary

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._seen = SeenKeyStore(spark, self.seen_path)

    @abstractmethod
    def totals_of(self, orders: DataFrame) -> DataFrame:
        """Aggregate ``orders``, which have the amounts and ``columns``, into a summary increment."""

    def changes(self, feed_dir: str) -> DataFrame:
        feed = read_parquet_stream(self.spark, feed_dir, RAW_ORDER_SCHEMA)
        return feed.select(
            "OrderID", "RowSeq", "Quantity", "NetSales", "Profit", *self.columns
        )

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        new_orders = cleaning.normalise_missing_values(
            self._seen.first_arrivals(batch_id, batch_df, ["RowSeq"])
        )
        valid_orders = cleaning.add_profit_margin(
            cleaning.filter_valid_orders(new_orders)
        )
        self.summary.add(batch_id, materialize(self.totals_of(valid_orders)))

    def compact(self, max_files: int = 16) -> None:
        self._seen.table.compact(max_files)


class RegionalSales(_StreamingSummary):
    """Updates the regional sales report with each batch's new orders."""

    columns = ("CustomerRegion",)

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.summary = IncrementalSummary(
            spark,
            self.table_path,
            keys=table_schema(CustomerRegion=StringType()),
            measures=regional_measures(),
            period=F.lit("all"),
        )

    def totals_of(self, orders: DataFrame) -> DataFrame:
        return totals(orders, "CustomerRegion")

    def result(self) -> DataFrame:
        return regional_sales(self.summary.totals())


class WeeklyRevenue(_StreamingSummary):
    """Aggregates revenue per category over seven-day windows of order date that slide by one day.

    There is no watermark, so an order updates its seven windows no matter how late it arrives.
    """

    WINDOW_DAYS = 7
    columns = ("OrderDate", "ProductCategory")

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.summary = IncrementalSummary(
            spark,
            self.table_path,
            keys=table_schema(WindowStart=DateType(), ProductCategory=StringType()),
            measures=[
                row_count().alias("Orders"),
                units().alias("Units"),
                revenue().alias("Revenue_USD"),
            ],
            period=F.year("WindowStart"),
        )

    def totals_of(self, orders: DataFrame) -> DataFrame:
        parsed_orders = cleaning.parse_order_date(orders)
        return (
            totals(parsed_orders, "ProductCategory", to_day("OrderDate").alias("Day"))
            .filter("Day is not null")
            .withColumn(
                "DaysIn", F.expr(f"explode(sequence(0, {self.WINDOW_DAYS - 1}))")
            )
            .withColumn("WindowStart", F.date_sub("Day", "DaysIn"))
        )

    def result(self) -> DataFrame:
        return self.summary.report()


class FeedMonitor(StreamJob):
    """Counts rows per arrival day: total, missing an ID, invalid, undated and late.

    With only one row per day, the result fits in Spark's state store and each batch rewrites it.
    """

    LATE_AFTER_DAYS = 7
    output_mode = "complete"

    def changes(self, feed_dir: str) -> DataFrame:
        delay_days = F.datediff(to_day("ReceivedAt"), to_day("OrderDate"))
        return (
            cleaning.parse_order_date(
                read_parquet_stream(self.spark, feed_dir, RAW_ORDER_SCHEMA)
            )
            .groupBy(to_day("ReceivedAt").alias("ArrivalDay"))
            .agg(
                F.count("*").alias("ReceivedRows"),
                F.count_if(F.isnull("OrderID")).alias("MissingIDs"),
                F.count_if(~cleaning.is_valid()).alias("InvalidRows"),
                F.count_if(F.isnull("OrderDate")).alias("UndatedRows"),
                F.count_if(delay_days > self.LATE_AFTER_DAYS).alias("LateRows"),
            )
        )

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        write_flat(batch_df, self.table_path)

    def result(self) -> DataFrame:
        return read_flat(self.spark, self.table_path)
