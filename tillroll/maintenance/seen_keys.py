"""A persistent key-only table for deduplicating rows across batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from tillroll.maintenance.id_blocks import IdBlockTable
from tillroll.operators.ordered import SortOrder, first_per_group
from tillroll.schema import table_schema
from tillroll.sources.parquet import has_data
from tillroll.workspace import materialize


class SeenKeyStore:
    """Stores each key with the batch it was first seen in. ``keys`` must include ``OrderID``.

    Keys never expire, since duplicates must be detected however late they arrive. A batch reads
    only the keys in its own order id ranges.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str] = ("OrderID",)
    ):
        self._keys = list(keys)
        schema = table_schema(**dict.fromkeys(keys, LongType()), Batch=StringType())
        self.table = IdBlockTable(spark, path, schema)

    def first_arrivals(
        self, batch_id: str, df: DataFrame, order_by: SortOrder
    ) -> DataFrame:
        """Record keys not seen in any other batch and return the first row of each by ``order_by``.

        Null is a valid key. Retrying an interrupted batch returns the same rows.
        """
        self.table.recover()
        # Grouping and joining on the same non-null key columns requires only one shuffle.
        join_keys = {f"_Value{key}": F.expr(f"nvl({key}, 0L)") for key in self._keys}
        join_keys |= {f"_IsNull{key}": F.isnull(key) for key in self._keys}
        new_rows = first_per_group(df.withColumns(join_keys), list(join_keys), order_by)
        if has_data(self.table.spark, self.table.path):
            stored = self.table.read_blocks(self.table.blocks_of(df))
            seen_keys = (
                stored.filter(stored["Batch"] != batch_id)
                .withColumns(join_keys)
                .select(*join_keys)
            )
            new_rows = new_rows.join(seen_keys, list(join_keys), "left_anti")
        new_rows = materialize(new_rows.drop(*join_keys), self.table.spark)
        self.table.append(new_rows.withColumn("Batch", F.lit(batch_id)))
        return new_rows
