"""Acceptance checks for the published clean table."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillroll.functions.money import to_cents
from tillroll.schema import REQUIRED_COLUMNS
from tillroll.sources import parquet

EXPECTED_COLUMNS = (*REQUIRED_COLUMNS, "Year", "Month", "ProfitMarginPct")


def check_orders(orders: DataFrame, rows_written: int) -> DataFrame:
    """Compute ``Violations`` and ``Passed`` per ``Rule`` in one scan, without raising on failure.

    If a column that a rule needs is missing, it is treated as all null.
    """
    missing_columns = [name for name in EXPECTED_COLUMNS if name not in orders.columns]
    missing_rule_inputs = {"ProfitMarginPct", "Quantity", "NetSales"} - set(
        orders.columns
    )
    violations = {
        "required_columns": F.lit(len(missing_columns)),
        "non_empty": F.expr("if(count(*) = 0, 1, 0)"),
        "margin_at_most_100": F.expr(
            "count_if(ProfitMarginPct is null or ProfitMarginPct > 100)"
        ),
        "quantity_positive": F.expr("count_if(Quantity is null or Quantity <= 0)"),
        "read_back_count": F.abs(F.count("*") - rows_written),
        "revenue_positive": F.when(F.sum(to_cents("NetSales")) > 0, 0).otherwise(1),
    }
    return (
        orders.withColumns(
            {name: F.expr("double(null)") for name in missing_rule_inputs}
        )
        .agg(*(count.cast("bigint").alias(rule) for rule, count in violations.items()))
        .unpivot([], list(violations), "Rule", "Violations")
        .withColumn("Passed", F.expr("Violations = 0"))
    )


def publish_and_check(orders: DataFrame, path: str) -> DataFrame:
    """Write the flat table while observing its row count, then read it back and validate it."""
    observation = Observation()
    parquet.write_flat(orders.observe(observation, F.count("*").alias("rows")), path)
    return check_orders(
        parquet.read_flat(orders.sparkSession, path), observation.get["rows"]
    )
