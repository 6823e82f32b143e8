"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Parquet written by pandas has nanosecond timestamps, which Spark otherwise rejects.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    # Recording the Python call site of every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Merges and streams reuse more compiled stages per batch than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and cluster sizing come from ``spark-submit``."""
    settings = {"spark.app.name": "tillroll", **SETTINGS, **(overrides or {})}
    return SparkSession.builder.config(map=settings).getOrCreate()
