"""Transformations that turn raw orders into the clean table.

Deduplication runs before validation, so an order whose first occurrence is invalid is dropped
even if a later duplicate is valid. Extra columns pass through unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import dates, money
from tillroll.functions.numbers import number_sql
from tillroll.functions.text import quote_name
from tillroll.operators.joins import Lookup
from tillroll.operators.ordered import first_per_group
from tillroll.schema import CLEAN_COLUMNS, NUMBER_COLUMNS, ORDER_SCHEMA, ORDER_COLUMNS

# Default values used to fill nulls.
DEFAULTS = {"DiscountPct": 0.0, "ShippingStatus": "Unknown"}

# Maps each rejection reason to its SQL predicate. The first matching rule sets the reason.
REJECTION_RULES = {
    "missing_quantity": "Quantity is null or isnan(Quantity)",
    "nonpositive_quantity": "Quantity <= 0",
    "missing_net_sales": "NetSales is null or isnan(NetSales)",
    "negative_net_sales": "NetSales < 0",
}


def is_valid() -> Column:
    """Return a predicate for positive quantity and non-negative revenue. It is never null."""
    return F.expr(f"not ({' or '.join(REJECTION_RULES.values())})")


def _get_rejection_reason() -> Column:
    cases = " ".join(
        f"when {condition} then '{name}'" for name, condition in REJECTION_RULES.items()
    )
    return F.expr(f"case {cases} end")


def _fail_if_unparseable(
    orders: DataFrame, column_name: str, parsed_value: Column
) -> DataFrame:
    """Assert that a column parses, using a filter so Spark checks it even if it is unused."""
    raw_value = F.expr(f"nullif(string({column_name}), '')")
    message = F.concat(F.lit(f"Unreadable {column_name}: "), raw_value)
    return orders.filter(
        F.assert_true(raw_value.isNull() | parsed_value.isNotNull(), message).isNull()
    )


def normalise_missing_values(orders: DataFrame) -> DataFrame:
    """Replace NaN and empty strings in the order columns with null."""
    nullify_templates = {
        "string": "if({0} = '', null, {0})",
        "double": "nanvl({0}, null)",
    }
    return orders.selectExpr(
        *(
            (
                f"{nullify_templates[dtype].format(name)} as {name}"
                if name in ORDER_COLUMNS and dtype in nullify_templates
                else quote_name(name)
            )
            for name, dtype in orders.dtypes
        )
    )


def coerce_numbers(orders: DataFrame, strict: bool = False) -> DataFrame:
    """Cast numeric columns to the schema. Unparseable values become null, or fail if ``strict``."""
    parsed_columns = {
        field.name: F.expr(
            number_sql(f"string({field.name})", ORDER_SCHEMA[field.name].dataType)
        )
        for field in orders.schema
        if field.name in NUMBER_COLUMNS
        and field.dataType != ORDER_SCHEMA[field.name].dataType
    }
    if strict:
        for name, value in parsed_columns.items():
            orders = _fail_if_unparseable(orders, name, value)
    return orders.withColumns(parsed_columns) if parsed_columns else orders


def dedupe_orders(orders: DataFrame, order_by: str = "RowSeq") -> DataFrame:
    """Deduplicate on ``OrderID``, keeping the earliest row. Null IDs are treated as one key."""
    return first_per_group(orders, ["OrderID"], [order_by])


def parse_order_date(
    orders: DataFrame, strict: bool = False, date_format: str | None = None
) -> DataFrame:
    """Parse ``OrderDate`` as ``timestamp_ntz``, using ISO format unless ``date_format`` is given.

    An unparseable date becomes null, or fails the job if ``strict``.
    """
    if dict(orders.dtypes)["OrderDate"] == "string":
        parsed_date = F.expr(dates.timestamp_sql("OrderDate", date_format))
    else:
        parsed_date = F.col("OrderDate").cast("timestamp_ntz")
    if strict:
        orders = _fail_if_unparseable(orders, "OrderDate", parsed_date)
    return orders.withColumn("OrderDate", parsed_date)


def add_calendar_columns(orders: DataFrame) -> DataFrame:
    """Add or overwrite ``Year``, ``Month`` and ``YearMonth``, derived from the parsed date."""
    return orders.withColumns(
        {
            "Year": F.year("OrderDate"),
            "Month": dates.format_month("OrderDate"),
            "YearMonth": dates.format_year_month("OrderDate"),
        }
    )


def fill_defaults(orders: DataFrame) -> DataFrame:
    """Fill missing discounts and shipping statuses with defaults. Amounts are not recomputed."""
    return orders.fillna(DEFAULTS)


def add_profit_margin(orders: DataFrame) -> DataFrame:
    """Add ``ProfitMarginPct``, profit as a percentage of net sales."""
    return orders.withColumn(
        "ProfitMarginPct", money.margin_percent("Profit", "NetSales")
    )


def filter_valid_orders(orders: DataFrame) -> DataFrame:
    """Drop orders without a positive quantity or with missing or negative revenue."""
    return orders.filter(is_valid())


def standardise_orders(
    orders: DataFrame, strict: bool = False, date_format: str | None = None
) -> DataFrame:
    """Conform orders to the clean table's schema without dropping any rows."""
    standardised_df = (
        normalise_missing_values(orders)
        .transform(parse_order_date, strict, date_format)
        .transform(add_calendar_columns)
        .transform(fill_defaults)
        .transform(add_profit_margin)
    )
    extra_columns = [
        quote_name(name) for name in orders.columns if name not in CLEAN_COLUMNS
    ]
    return standardised_df.selectExpr(*CLEAN_COLUMNS, *extra_columns)


def clean_orders(
    orders: DataFrame,
    order_by: str = "RowSeq",
    strict: bool = False,
    date_format: str | None = None,
) -> DataFrame:
    """Build the clean table: deduplicate, standardise and drop invalid orders.

    Numeric columns may be strings. If ``strict``, an unparseable number or date fails the job.
    """
    deduped_df = dedupe_orders(coerce_numbers(orders, strict), order_by)
    return filter_valid_orders(standardise_orders(deduped_df, strict, date_format))


def find_duplicate_ids(orders: DataFrame) -> Lookup:
    """Return a lookup of ``Copies`` and ``FirstRowSeq`` for each duplicated ``OrderID``."""
    id_counts_df = orders.groupBy("OrderID").agg(
        F.count("*").alias("Copies"), F.min("RowSeq").alias("FirstRowSeq")
    )
    return Lookup(id_counts_df.filter("Copies > 1"), "OrderID", rows_per_key="Copies")


def get_rejected_orders(orders: DataFrame) -> DataFrame:
    """Return the raw rows dropped by cleaning, with ``FirstRowSeq`` and ``Reason`` added."""
    reason = F.when(F.expr("RowSeq != FirstRowSeq"), "duplicate").otherwise(
        _get_rejection_reason()
    )
    return (
        find_duplicate_ids(orders)
        .attach(orders, "left")
        .withColumns(
            {"FirstRowSeq": F.coalesce("FirstRowSeq", "RowSeq"), "Reason": reason}
        )
        .filter("Reason is not null")
        .drop("Copies")
    )
