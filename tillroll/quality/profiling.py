"""Column profiling for the raw feed, including duplicate and invalid rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import normalise_label
from tillroll.operators.cleaning import normalise_missing_values
from tillroll.operators.joins import Lookup
from tillroll.schema import ORDER_SCHEMA
from tillroll.workspace import materialize

LABEL_COLUMNS = (
    "CustomerRegion",
    "ProductCategory",
    "ProductName",
    "PaymentMethod",
    "ShippingStatus",
)

# Each type group gets its own field, because a double cannot represent every 64-bit ID exactly.
_TYPE_GROUPS = {
    "Text": ("string",),
    "Whole": ("bigint", "int"),
    "Fraction": ("double",),
}


def column_profile(raw_orders: DataFrame) -> DataFrame:
    """Compute each order column's missing count, exact distinct count, range and maximum length.

    Columns are unpivoted in a single scan, and value counts are pre-aggregated before the shuffle.
    """

    def build_struct_sql(index, field):
        typed_fields = (
            f"cast({field.name if field.dataType.simpleString() in sql_types else 'null'}"
            f" as {sql_types[0]}) as {type_group}"
            for type_group, sql_types in _TYPE_GROUPS.items()
        )
        return f"struct({index} as ColumnNo, {', '.join(typed_fields)})"

    structs_sql = ", ".join(
        build_struct_sql(index, field) for index, field in enumerate(ORDER_SCHEMA)
    )
    unpivoted = normalise_missing_values(raw_orders).selectExpr(
        f"inline(array({structs_sql}))"
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).agg(
        F.count("*").alias("Times")
    )
    zero_counts = raw_orders.sparkSession.range(
        0, len(ORDER_SCHEMA), numPartitions=1
    ).selectExpr("int(id) as ColumnNo", "0L as Times")
    is_missing_sql = " and ".join(
        f"{type_group} is null" for type_group in _TYPE_GROUPS
    )
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy(F.get(F.lit(ORDER_SCHEMA.names), "ColumnNo").alias("ColumnName"))
        .agg(
            F.expr("sum(Times) as TotalRows"),
            F.expr(f"sum(if({is_missing_sql}, Times, 0)) as MissingValues"),
            F.expr(f"count_if(not ({is_missing_sql})) as DistinctValues"),
            F.expr("min(nvl(double(Whole), Fraction)) as MinNumber"),
            F.expr("max(nvl(double(Whole), Fraction)) as MaxNumber"),
            F.expr("max(length(Text)) as MaxLength"),
        )
    )


def label_variants(raw_orders: DataFrame) -> DataFrame:
    """List the spellings of each inconsistent label, with the most frequent as ``Preferred``.

    These variants differ only in case, whitespace or Unicode form, but produce separate report
    groups and region partitions.
    """
    spelling_counts = materialize(
        raw_orders.unpivot([], list(LABEL_COLUMNS), "ColumnName", "Spelling")
        .filter("Spelling != ''")
        .groupBy("ColumnName", "Spelling")
        .agg(F.count("*").alias("Occurrences"))
        .withColumn("Label", normalise_label("Spelling"))
    )
    inconsistent_labels = (
        spelling_counts.groupBy("ColumnName", "Label")
        .agg(
            F.expr("min_by(Spelling, struct(-Occurrences, Spelling)) as Preferred"),
            F.count("*").alias("Spellings"),
        )
        .filter("Spellings > 1")
    )
    variants = Lookup(inconsistent_labels, "ColumnName", "Label").attach(
        spelling_counts
    )
    return variants.select("ColumnName", "Spelling", "Occurrences", "Preferred")
