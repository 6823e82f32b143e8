"""Restore CSV files from an archive table that stores one row per line."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.csv_files import HAS_TEXT_SQL

LINES_PER_PART = 500_000


def restore_files(
    archive: DataFrame, output_dir: str, lines_per_part: int = LINES_PER_PART
) -> str:
    """Append the archived files to ``output_dir`` and return that path.

    Each delivery is written to ``FileName=<name>/Part=<n>/``. Large deliveries are split into
    parts that each start with the header, so no single task has to write the whole file. The CSV
    reader treats these parts as one delivery.
    """
    lines = archive.withColumn(
        "Part", F.expr(f"greatest(LineNo, 0) div {int(lines_per_part)}")
    )
    if not archive.filter(F.col("LineNo") >= lines_per_part).isEmpty():
        lines = lines.unionByName(_get_continuation_headers(lines))
    (
        lines.repartition("FileName", "Part")
        .sortWithinPartitions("FileName", "Part", "LineNo")
        .drop("LineNo")
        .write.mode("append")
        .partitionBy("FileName", "Part")
        .option("maxRecordsPerFile", 0)
        .text(output_dir)
    )
    return output_dir


def _get_continuation_headers(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(HAS_TEXT_SQL)
        .groupBy("FileName", "Part")
        .agg(F.expr("min(struct(LineNo, LineText)) as First"))
        .withColumn("Header", F.min("First").over(Window.partitionBy("FileName")))
        .filter("Header.LineNo < First.LineNo")
        .select("FileName", "Part", "Header.*")
    )
