"""Pre-load validation of CSV files, for reporting problems back to the data provider."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.schema import ORDER_COLUMNS, REQUIRED_COLUMNS
from tillroll.sources.csv_reader import Deliveries, lacking
from tillroll.sources.csv_values import MISSING_TOKENS, parse_lines


def check_headers(deliveries: Deliveries) -> DataFrame:
    """Report each file's missing and extra columns, and count lines with too few or many fields.

    A file passes if it has every required column and at least one data line.
    """
    line_counts = (
        deliveries.split_lines()
        .groupBy("FileName")
        .agg(
            F.expr("count(*) as Lines"),
            F.expr("count_if(size(Fields) < HeaderFields) as ShortLines"),
            F.expr(
                "count_if(size(Fields) > HeaderFields and not LikeHeader) as LongLines"
            ),
        )
    )
    headers = (
        deliveries.headers()
        .groupBy("FileName")
        .agg(
            F.expr("nvl(max(Header), array()) as Header"),
            F.expr("count(Header) as HeaderLines"),
        )
    )
    missing_columns = lacking(F.col("Header"), REQUIRED_COLUMNS)
    extra_columns = F.filter("Header", lambda name: ~name.isin(*ORDER_COLUMNS))
    return (
        headers.join(line_counts, "FileName", "left")
        .fillna(0)
        .select(
            "FileName",
            F.size("Header").alias("HeaderFields"),
            F.array_join(missing_columns, ",").alias("MissingColumns"),
            F.array_join(extra_columns, ",").alias("ExtraColumns"),
            F.expr("Lines - HeaderLines as DataLines"),
            "ShortLines",
            "LongLines",
        )
        .withColumn("Passed", F.expr("MissingColumns = '' and DataLines > 0"))
    )


def count_type_errors(
    deliveries: Deliveries,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    date_format: str | None = None,
) -> DataFrame:
    """Count the occurrences of each unparseable number or date per file and column."""
    parsed = parse_lines(
        deliveries, missing_tokens=missing_tokens, date_format=date_format
    )
    # Avoid a filter here: predicate pushdown would duplicate all of the parsing.
    explode_errors_sql = "inline(if(_Overlong is null, _Unreadable, null))"
    bad_values = parsed.selectExpr(
        "SourceLine.FileName", "SourceLine.Part", "_LikeHeader", explode_errors_sql
    )
    # One of the lines matching a file's header is the header itself, so subtract it.
    return (
        bad_values.groupBy(*bad_values.columns)
        .count()
        .groupBy("FileName", "ColumnName", F.col("Text").alias("BadValue"))
        .agg(F.expr("sum(count - int(_LikeHeader)) as Occurrences"))
        .filter("Occurrences > 0")
    )
