"""Export orders as standard CSV and read the export back losslessly."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.dates import format_iso_date
from tillroll.schema import ORDER_SCHEMA, ORDER_COLUMNS

# Spark's defaults escape quotes with a backslash and trim spaces; other tools expect neither.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable, so cap each file at a size one task can read efficiently.
ROWS_PER_FILE = 1_000_000


def write_csv(orders: DataFrame, path: str) -> str:
    """Write the 18 order columns as CSV with headers, overwriting any export, and return ``path``.

    A parsed ``OrderDate`` is written as ``yyyy-MM-dd``. Nulls are written as empty fields.
    """
    if dict(orders.dtypes)["OrderDate"] != "string":
        orders = orders.withColumn("OrderDate", format_iso_date("OrderDate"))
    writer = orders.selectExpr(*ORDER_COLUMNS).write.mode("overwrite")
    writer.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)
    return path


def read_exported_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read :func:`write_csv` output. Only empty fields are null, so text like ``NA`` is preserved."""
    return (
        spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .schema(ORDER_SCHEMA)
        .csv(path)
    )
