"""Test helpers for building small inputs and comparing results."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll import schema, settings
from tillroll.operators.cleaning import clean_orders
from tillroll.sources.tables import TABLE_SCHEMAS
from tillroll.sql_files import load_sql
from tillroll.workspace import materialize

# A valid, internally consistent synthetic order. Tests override individual fields.
DEFAULT_ORDER = {
    "OrderID": 1,
    "OrderDate": "2025-01-15",
    "Year": 2025,
    "Month": "01",
    "CustomerID": "CUST-1",
    "CustomerRegion": "North",
    "ProductCategory": "Lighting",
    "ProductName": "Lamp",
    "UnitPrice": 50.0,
    "Quantity": 2,
    "DiscountPct": 0.0,
    "GrossSales": 100.0,
    "DiscountAmount": 0.0,
    "NetSales": 100.0,
    "COGS": 60.0,
    "Profit": 40.0,
    "PaymentMethod": "Card",
    "ShippingStatus": "Shipped",
    "ReceivedAt": datetime(2025, 1, 16),
}

# Spark config that forces small inputs through the code paths meant for large datasets.
LARGE_SCALE_CONF = {
    settings.BROADCAST_BYTES.key: 0,
    settings.ROWS_PER_SALT.key: 20,
    settings.IDS_PER_BLOCK.key: 256,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}

# Total size of the product names generated by ``make_large_orders``.
BULK_BYTES = 2000 * 2048


class Stopped(Exception):
    """Raised to simulate a killed job."""


def stop(*args, **kwargs):
    raise Stopped


@contextmanager
def session_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily set session config values. On exit the keys are unset, not restored."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def make_arrow_table(rows: list[dict], table_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(table_schema))


def make_df(
    spark: SparkSession, rows: list[dict], table_schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, table_schema), table_schema)


def make_raw_rows(*overrides: dict) -> list[dict]:
    """Build one default order per override, numbering ``RowSeq`` and ``OrderID`` unless set."""
    return [
        DEFAULT_ORDER | {"RowSeq": row_seq, "OrderID": row_seq} | override
        for row_seq, override in enumerate(overrides, 1)
    ]


def make_raw_df(spark: SparkSession, *overrides: dict) -> DataFrame:
    return make_df(spark, make_raw_rows(*overrides), schema.RAW_ORDER_SCHEMA)


def make_clean_df(spark: SparkSession, *overrides: dict) -> DataFrame:
    return clean_orders(make_raw_df(spark, *overrides)).drop("RowSeq", "ReceivedAt")


def make_large_orders(spark: SparkSession) -> DataFrame:
    """Build 2,000 raw orders, each with a synthetic 2 KiB product name that compresses poorly."""
    name_expr = (
        "array_join(transform(sequence(1, 16), n -> sha2(id || '/' || n, 512)), '')"
    )
    df = spark.range(1, 2001, numPartitions=4).selectExpr(
        "id as RowSeq", "id as OrderID", f"{name_expr} as ProductName"
    )
    defaults = {
        key: F.lit(value)
        for key, value in DEFAULT_ORDER.items()
        if key not in df.columns
    }
    return materialize(df.withColumns(defaults).to(schema.RAW_ORDER_SCHEMA))


def write_data_dir(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table as Parquet and return the directory. Omitted tables are written empty."""
    for name, table_schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), table_schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def kept_orders(data_dir: str) -> pd.DataFrame:
    """Return the orders as cleaned by DuckDB, including ``OrderDay``, for brute-force checks."""
    return run_sql(load_sql("kept_orders"), data_dir).to_pandas(
        integer_object_nulls=True, date_as_object=False
    )


def as_pandas(result: DataFrame) -> pd.DataFrame:
    return result.toArrow().to_pandas(integer_object_nulls=True, date_as_object=False)


def list_data_files(directory: Path) -> set[Path]:
    """Return the relative paths of the non-hidden Parquet part files under ``directory``."""
    paths = (path.relative_to(directory) for path in directory.rglob("part-*.parquet"))
    return {path for path in paths if not any(part[0] in "_." for part in path.parts)}


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in _to_arrow(result).columns)))


def _sort_table(table: pa.Table) -> pa.Table:
    return table.sort_by([(name, "ascending") for name in table.column_names])


def collect_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in ascending order, with NaNs and then nulls last."""
    return collect_tuples(_sort_table(_to_arrow(result)))


def _mismatch_mask(
    left: pa.ChunkedArray, right: pa.ChunkedArray, tolerance: float
) -> pa.ChunkedArray:
    is_match = pc.equal(left, right)
    if pa.types.is_floating(left.type):
        is_close = pc.less_equal(pc.abs(pc.subtract(left, right)), tolerance)
        is_match = pc.or_(
            pc.or_(is_match, is_close), pc.and_(pc.is_nan(left), pc.is_nan(right))
        )
    return pc.invert(
        pc.coalesce(is_match, pc.and_(pc.is_null(left), pc.is_null(right)))
    )


def assert_same_table(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    ordered: bool = False,
    tolerance: float = 0,
) -> None:
    """Assert that column names, types and rows match. Floats may differ by up to ``tolerance``."""
    actual_table, expected_table = _to_arrow(actual), _to_arrow(expected)
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    assert actual_table.num_rows == expected_table.num_rows
    if not ordered:
        actual_table, expected_table = _sort_table(actual_table), _sort_table(
            expected_table
        )
    for name in actual_table.column_names:
        row = pc.index(
            _mismatch_mask(actual_table[name], expected_table[name], tolerance), True
        ).as_py()
        assert (
            row < 0
        ), f"{name}: {collect_tuples(actual_table.slice(row, 1))} != {collect_tuples(expected_table.slice(row, 1))}"


def get_physical_plan(result: DataFrame) -> str:
    """Return the formatted physical plan."""
    explain = result.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(result._jdf.queryExecution(), "formatted")


def measure_task_metric(
    spark: SparkSession, metric: str, action: Callable[[], object]
) -> int:
    """Run ``action`` and sum a metric such as ``inputRecords`` over all of its tasks."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        getattr(status_store.lastStageAttempt(stage_id), metric)()
        for stage_id in stage_ids
    )
