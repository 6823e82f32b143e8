"""Parse CSV fields into typed order rows and report parse errors."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import timestamp_sql
from tillroll.functions.numbers import number_sql
from tillroll.functions.text import quote_name, quote_text
from tillroll.schema import NUMBER_COLUMNS, ORDER_SCHEMA, ORDER_COLUMNS
from tillroll.sources.csv_reader import Deliveries
from tillroll.workspace import materialize_with_metrics

# Tokens treated as null in addition to the empty string. These match the pandas defaults.
MISSING_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Per-line SQL expressions that are summed to produce the load metrics.
_COUNT_EXPRESSIONS = {
    "row_count": "int(_Overlong is null)",
    "overlong_lines": "int(_Overlong is not null)",
    "unreadable_values": "if(_Overlong is null, array_size(_Unreadable), 0)",
}


def parse_lines(
    deliveries: Deliveries,
    extra_columns: Mapping[str, str] | None = None,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    date_format: str | None = None,
) -> DataFrame:
    """Parse each non-empty line into a typed row with the order columns and ``extra_columns``.

    Each row also has ``SourceLine`` (its position across all files), ``_Unreadable`` (values that
    failed to parse), ``_Overlong`` (the raw line, if it has too many fields) and ``_LikeHeader``
    (whether it matches the header).
    """
    columns = {name: name for name in ORDER_COLUMNS} | dict(extra_columns or {})
    raw_fields = {
        column: f"get(Fields, Slots[{i}])" for i, column in enumerate(columns.values())
    }
    missing_sql = ", ".join(map(quote_text, ["", *missing_tokens]))

    string_exprs = {
        name: f"if({field} in ({missing_sql}), null, {field})"
        for name, field in raw_fields.items()
    }
    numeric_exprs = {
        name: number_sql(raw_fields[name], ORDER_SCHEMA[name].dataType)
        for name in NUMBER_COLUMNS
    }
    parse_exprs = numeric_exprs | {
        "OrderDate": timestamp_sql(raw_fields["OrderDate"], date_format)
    }
    error_conditions = {
        name: f"{expr} is null and {raw_fields[name]} not in ({missing_sql})"
        for name, expr in parse_exprs.items()
    }
    return deliveries.split_lines(list(columns)).selectExpr(
        *(
            f"{expr} as {quote_name(name)}"
            for name, expr in (string_exprs | numeric_exprs).items()
        ),
        "struct(FileName, Part, Split, Line) as SourceLine",
        "LikeHeader as _LikeHeader",
        "if(size(Fields) > HeaderFields and not LikeHeader, LineText, null) as _Overlong",
        f"{_build_parse_errors_sql(error_conditions, raw_fields)} as _Unreadable",
    )


def _build_parse_errors_sql(
    error_conditions: Mapping[str, str], raw_fields: Mapping[str, str]
) -> str:
    """Build SQL listing the name and raw text of each unparseable field, or null if there are none.

    ``array_compact`` has no codegen support, so it is only evaluated for lines with errors.
    """
    entries = ", ".join(
        f"if({condition}, named_struct('ColumnName', '{name}', 'Text', {raw_fields[name]}), null)"
        for name, condition in error_conditions.items()
    )
    return f"if({' or '.join(error_conditions.values())}, array_compact(array({entries})), null)"


@dataclass(frozen=True)
class DataLines:
    """Materialized parsed lines, excluding headers, with counts collected during the write."""

    lines: DataFrame
    row_count: int
    overlong_lines: int
    unreadable_values: int

    @classmethod
    def store(cls, parsed_df: DataFrame, header_count: int) -> "DataLines":
        """Materialize :func:`parse_lines` output for files with ``header_count`` headers in total."""

        def materialize_with_counts(df, count_condition):
            metrics = {
                name: F.expr(f"nvl(sum(if({count_condition}, {expr}, 0)), 0)")
                for name, expr in _COUNT_EXPRESSIONS.items()
            }
            return materialize_with_metrics(
                df, alike=F.count_if("_LikeHeader"), **metrics
            )

        materialized_df, counts = materialize_with_counts(
            parsed_df, count_condition="not _LikeHeader"
        )
        if counts["alike"] < header_count:
            raise RuntimeError(
                "A file no longer has the header it had; did it change while read?"
            )
        lines = materialized_df.where("not _LikeHeader")
        if counts["alike"] > header_count:
            repeated_headers, repeated_counts = materialize_with_counts(
                _find_repeated_headers(materialized_df), count_condition="_LikeHeader"
            )
            lines = lines.unionByName(repeated_headers)
            counts = {
                name: counts[name] + repeated_counts[name]
                for name in _COUNT_EXPRESSIONS
            }
        return cls(lines, **{name: counts[name] for name in _COUNT_EXPRESSIONS})

    def rows(self) -> DataFrame:
        """Return raw orders with their ``SourceLine``, excluding lines with too many fields."""
        return self.lines.where("_Overlong is null").drop(
            "_LikeHeader", "_Overlong", "_Unreadable"
        )

    def problems(self) -> DataFrame:
        """Return one row per overlong line or unparseable value.

        The columns are ``FileName``, ``Problem``, ``ColumnName`` and ``Text``.
        """
        line_error_sql = (
            "array(named_struct('ColumnName', string(null), 'Text', _Overlong))"
        )
        return self.lines.selectExpr(
            "SourceLine.FileName",
            "if(_Overlong is null, 'unreadable_value', 'overlong_line') as Problem",
            f"inline(if(_Overlong is null, _Unreadable, {line_error_sql}))",
        )


def _find_repeated_headers(lines: DataFrame) -> DataFrame:
    """Return lines that repeat their file's header. These are treated as data."""
    header_matches = lines.where("_LikeHeader")
    headers = header_matches.groupBy("SourceLine.FileName", "SourceLine.Part").agg(
        F.min("SourceLine").alias("SourceLine")
    )
    return header_matches.join(headers, "SourceLine", "left_anti")
