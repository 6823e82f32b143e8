"""Order version history with validity intervals (SCD Type 2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import normalise_missing_values
from tillroll.operators.joins import Lookup
from tillroll.operators.ordered import apply_range_partitioned_window
from tillroll.workspace import materialize

TRACKED_COLUMNS = ("CustomerRegion", "Quantity", "NetSales")


def order_version_history(orders: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return each order's versions: its clean row, if any, then its corrections chronologically.

    A version is valid from ``ValidFrom`` until ``ValidTo``; a null bound is open-ended. Invalid
    corrections and cancellations also count as versions. Only the corrections are sorted, since an
    uncorrected order has a single version.
    """
    originals = materialize(
        orders.filter("OrderID is not null").select("OrderID", *TRACKED_COLUMNS)
    )
    changes = apply_range_partitioned_window(
        normalise_missing_values(corrections.filter("OrderID is not null"))
        .selectExpr(
            "OrderID",
            "ChangeID",
            "ChangedAt as ValidFrom",
            "IsDeleted",
            *TRACKED_COLUMNS,
        )
        .distinct(),
        keys=["OrderID"],
        order=["ValidFrom", "ChangeID"],
        number="Version",
        following={"ValidTo": "ValidFrom"},
    )
    first_changes = changes.filter("Version = 1").selectExpr(
        "OrderID", "ValidFrom as ValidTo"
    )
    first_versions = originals.join(first_changes, "OrderID", "left").withColumns(
        {"Version": F.lit(1), "IsDeleted": F.lit(False)}
    )
    superseded = first_versions.filter("ValidTo is not null").selectExpr(
        "OrderID", "1 as Earlier"
    )
    later_versions = (
        Lookup(superseded, "OrderID")
        .attach(changes, "left")
        .withColumn("Version", F.expr("int(Version + nvl(Earlier, 0))"))
    )
    return first_versions.unionByName(
        later_versions, allowMissingColumns=True
    ).selectExpr(
        "OrderID",
        "Version",
        "ChangeID",
        "ValidFrom",
        "ValidTo",
        "IsDeleted",
        "ValidTo is null as IsLatest",
        *TRACKED_COLUMNS,
    )
