"""Detect duplicate orders, whether they share an ID or have different IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import to_day
from tillroll.operators.cleaning import (
    is_valid,
    normalise_missing_values,
    find_duplicate_ids,
)
from tillroll.operators.joins import Lookup
from tillroll.schema import ORDER_COLUMNS
from tillroll.workspace import materialize

_DUPLICATE_MATCH_COLUMNS = (
    "CustomerID",
    "ProductName",
    "Quantity",
    "NetSales",
    "OrderDay",
)


def duplicate_order_conflicts(raw_orders: DataFrame) -> DataFrame:
    """Return the row count, distinct version count and conflicting columns per duplicate ID.

    ``ValidCopyLost`` flags orders that cleaning drops because the first copy is invalid, even
    though a later one is valid. Only rows with duplicate IDs are compared.
    """
    orders_with_id = raw_orders.filter("OrderID is not null")
    versions = (
        normalise_missing_values(
            find_duplicate_ids(orders_with_id).attach(orders_with_id)
        )
        .groupBy(*ORDER_COLUMNS, "Copies")
        .agg(F.expr("bool_or(RowSeq = FirstRowSeq) as CameFirst"))
        .withColumn("IsValid", is_valid())
    )
    conflicting_columns_sql = ", ".join(
        f"if(min({name}) != max({name}) or count({name}) not in (0, count(*)), '{name}', null)"
        for name in ORDER_COLUMNS
        if name != "OrderID"
    )
    return versions.groupBy("OrderID", "Copies").agg(
        F.count("*").alias("Versions"),
        F.expr(f"concat_ws(',', {conflicting_columns_sql}) as DifferingColumns"),
        F.expr(
            "bool_or(CameFirst and not IsValid) and bool_or(IsValid) as ValidCopyLost"
        ),
    )


def suspected_double_orders(orders: DataFrame) -> DataFrame:
    """Find clean orders matching a lower ID on customer, product, quantity, net sales and day.

    Each duplicate is reported once, against the lowest ID in its group, regardless of group size.
    """
    candidates = materialize(
        orders.dropna(subset=["OrderID", "CustomerID", "ProductName", "OrderDate"])
        .withColumn("OrderDay", to_day("OrderDate"))
        .select("OrderID", *_DUPLICATE_MATCH_COLUMNS)
    )
    duplicate_groups = (
        candidates.groupBy(*_DUPLICATE_MATCH_COLUMNS)
        .agg(F.min("OrderID").alias("OriginalOrderID"), F.count("*").alias("GroupSize"))
        .filter("GroupSize > 1")
    )
    return (
        Lookup(duplicate_groups, *_DUPLICATE_MATCH_COLUMNS, rows_per_key="GroupSize")
        .attach(candidates)
        .filter("OrderID != OriginalOrderID")
        .select(
            "OrderID",
            "OriginalOrderID",
            "GroupSize",
            "CustomerID",
            "OrderDay",
            "NetSales",
        )
    )
