"""Star schema for BI tools: order facts with customer, product, region and calendar dimensions."""

from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructType

from tillroll import files
from tillroll.functions.dates import to_day
from tillroll.maintenance.journal import JournaledTable
from tillroll.maintenance.seen_keys import SeenKeyStore
from tillroll.operators.cleaning import (
    add_calendar_columns,
    standardise_orders,
    filter_valid_orders,
)
from tillroll.operators.joins import Lookup, null_safe_join
from tillroll.operators.ordered import apply_range_partitioned_window
from tillroll.schema import CLEAN_ORDER_SCHEMA, table_schema
from tillroll.sources.parquet import (
    overwrite_partitions,
    get_partition_path,
    write_flat,
)
from tillroll.workspace import materialize, scratch_scope

# Each dimension's surrogate key and attribute columns. The calendar key is derived from the date.
DIMENSIONS = {
    "calendar": ("DateKey", ("Day", "Year", "Month", "YearMonth")),
    "customer": ("CustomerKey", ("CustomerID",)),
    "product": ("ProductKey", ("ProductCategory", "ProductName")),
    "region": ("RegionKey", ("CustomerRegion",)),
}
MEASURES = ("Quantity", "NetSales", "Profit")

_DATE_KEY_SQL = "nvl(Year * 10000 + month(Day) * 100 + day(Day), 0)"
_DIMENSION_KEYS = [key for key, _ in DIMENSIONS.values()]

# The order columns that identify a dimension member. Other calendar attributes derive from Day.
_NATURAL_KEYS = {name: attributes for name, (_, attributes) in DIMENSIONS.items()} | {
    "calendar": ("Day",)
}
_NATURAL_KEY_COLUMNS = [
    column for columns in _NATURAL_KEYS.values() for column in columns
]

_COMBINED_SCHEMA = table_schema(
    CLEAN_ORDER_SCHEMA,
    **dict.fromkeys(_DIMENSION_KEYS, LongType()) | {"DateKey": IntegerType()},
    Day=DateType(),
    Batch=StringType(),
)


class StarSchema:
    """A ``facts`` table and one table per dimension under ``base_dir``, each partitioned by batch.

    Surrogate keys are assigned from 1 by first appearance among the valid, deduplicated orders, so
    keys are stable and a rebuild from the same feed reproduces them. Natural keys use exact,
    null-safe equality. ``DateKey`` is the date as yyyyMMdd, or 0 for undated orders.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        def make_table(name: str, *columns: str) -> JournaledTable:
            schema = StructType(
                [_COMBINED_SCHEMA[column] for column in (*columns, "Batch")]
            )
            return JournaledTable(spark, files.child(base_dir, name), schema, ["Batch"])

        self.spark = spark
        self.facts = make_table("facts", "OrderID", *_DIMENSION_KEYS, *MEASURES)
        self.dimensions = {
            name: make_table(name, key, *attributes)
            for name, (key, attributes) in DIMENSIONS.items()
        }
        self._seen = SeenKeyStore(spark, files.child(base_dir, "_seen"))
        self._begun = files.child(base_dir, "_begun")

    def load(self, batch_id: str, raw_orders: DataFrame) -> None:
        """Load a batch's new dimension members and facts. Batches must arrive in ``RowSeq`` order.

        A batch overwrites only its own partitions, so an interrupted batch is safe to retry. It
        must be retried before the next batch, whose surrogate keys continue its sequence.
        """
        if not self.facts.begin(batch_id):
            return
        started_batches = set(map(unquote, files.list_names(self.spark, self._begun)))
        if unfinished := started_batches - {*self.facts.applied_batches(), batch_id}:
            raise ValueError(
                f"Load the stopped batch {min(unfinished)} again before {batch_id}."
            )
        files.create_marker(
            self.spark, files.child(self._begun, quote(batch_id, safe=""))
        )

        with scratch_scope(self.spark):
            standardised = standardise_orders(raw_orders).withColumn(
                "Day", to_day("OrderDate")
            )
            projected = standardised.select(
                "OrderID", "RowSeq", *_NATURAL_KEY_COLUMNS, *MEASURES
            )
            orders = filter_valid_orders(
                self._seen.first_arrivals(batch_id, projected, ["RowSeq"])
            )
            lookups = [self._extend(name, batch_id, orders) for name in DIMENSIONS]

            # Join small dimensions first, so surrogate keys replace natural keys before a shuffle.
            facts = orders.drop("RowSeq")
            for lookup in sorted(lookups, key=lambda lookup: not lookup.is_small):
                facts = lookup.attach(facts).drop("Uses", *lookup.keys)
            partition_path = get_partition_path(
                self.spark, self.facts.path, ["Batch"], [batch_id]
            )
            write_flat(facts.to(self.facts.schema[:-1]), partition_path)
        self.facts.record(batch_id)

    def matched(self) -> DataFrame:
        """Return the stored facts joined with the attributes of all four dimensions."""
        facts = self.facts.read().drop("Batch")
        lookups = [
            Lookup(self.dimensions[name].read().drop("Batch"), key)
            for name, (key, _) in DIMENSIONS.items()
        ]
        # Join large dimensions first, so the facts are shuffled before other attributes widen them.
        joined = facts
        for lookup in sorted(lookups, key=lambda lookup: lookup.is_small):
            joined = lookup.attach(joined)
        attribute_columns = [
            column for _, columns in DIMENSIONS.values() for column in columns
        ]
        return joined.select(*facts.columns, *attribute_columns)

    def check(self) -> DataFrame:
        """Count, per ``Dimension``, the stored facts that do not match exactly one member."""
        count_dfs = [
            table.read().selectExpr(
                f"'{name}' as Dimension", f"bigint({key}) as Key", *count_exprs
            )
            for name, (key, _) in DIMENSIONS.items()
            for table, count_exprs in [
                (self.facts, ["1 as Facts", "0 as Members"]),
                (self.dimensions[name], ["0", "1"]),
            ]
        ]
        return (
            reduce(lambda acc, df: acc.union(df), count_dfs)
            .groupBy("Dimension", "Key")
            .agg(F.sum("Facts").alias("Facts"), F.sum("Members").alias("Members"))
            .groupBy("Dimension")
            .agg(F.expr("sum(if(Members = 1, 0, Facts)) as UnmatchedFacts"))
            .withColumn("Passed", F.col("UnmatchedFacts") == 0)
        )

    def _extend(self, name: str, batch_id: str, orders: DataFrame) -> Lookup:
        """Insert new dimension members and return a lookup of all members used by ``orders``."""
        (key, _), natural_keys, table = (
            DIMENSIONS[name],
            _NATURAL_KEYS[name],
            self.dimensions[name],
        )
        existing_members = table.read().filter(F.col("Batch") != batch_id)
        batch_members = materialize(
            orders.groupBy(*natural_keys).agg(
                F.min("RowSeq").alias("FirstRowSeq"), F.count("*").alias("Uses")
            )
        )
        new_members = null_safe_join(
            batch_members, existing_members, natural_keys, "left_anti"
        )
        if name == "calendar":
            days = add_calendar_columns(
                new_members.withColumn("OrderDate", F.col("Day"))
            )
            inserts = days.withColumn(key, F.expr(_DATE_KEY_SQL))
        else:
            max_key = existing_members.agg(F.max(key)).first()[0] or 0
            numbered = apply_range_partitioned_window(
                new_members, [], ["FirstRowSeq"], number="Number"
            )
            inserts = numbered.withColumn(key, F.col("Number") + max_key)
        _overwrite_batch_partition(table, batch_id, inserts.hint("rebalance"))

        matches = null_safe_join(
            batch_members, table.read(), natural_keys, "left"
        ).groupBy(*natural_keys, "Uses")
        resolved_keys = matches.agg(F.when(F.count(key) == 1, F.min(key)).alias(key))
        lookup = Lookup(
            resolved_keys,
            *natural_keys,
            rows_per_key="Uses",
            faults=F.count_if(F.isnull(key)),
        )
        if lookup.measured["faults"]:
            raise RuntimeError(
                f"Some facts of {batch_id} do not find exactly one {name}."
            )
        return lookup


def _overwrite_batch_partition(
    table: JournaledTable, batch_id: str, df: DataFrame
) -> None:
    batch_df = df.withColumn("Batch", F.lit(batch_id)).to(table.schema)
    overwrite_partitions(batch_df, table.path, table.partition_by)
