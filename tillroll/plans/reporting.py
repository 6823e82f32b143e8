"""Build the four standard reports from the published clean table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.analytics import sales
from tillroll.operators.totals import totals
from tillroll.plans.etl import DEFAULT_OPTIONS, LoadOptions, get_or_build_clean_orders
from tillroll.workspace import materialize

REPORTS = {
    "regional": sales.regional_sales,
    "category": sales.category_summary,
    "payment_shipping": sales.payment_shipping_head,
    "monthly": sales.monthly_summary,
}

# Maps each column of the stacked output to its source columns in the individual reports.
_STACKED_COLUMN_SOURCES = {
    "Label": ("CustomerRegion", "ProductCategory", "PaymentMethod", "YearMonth"),
    "SubLabel": ("ShippingStatus",),
    "Orders": ("TotalOrders", "OrderCount", "MonthlyOrders"),
    "Units": ("TotalUnitsSold", "UnitsSold", "TotalUnits"),
    "Revenue_USD": (
        "TotalRevenue_USD",
        "CategoryRevenue_USD",
        "NetRevenue_USD",
        "MonthlyRevenue_USD",
    ),
    "Profit_USD": ("TotalProfit_USD", "MonthlyProfit_USD"),
    "AvgOrderValue_USD": ("AvgOrderValue_USD",),
    "AvgMargin_Pct": ("AvgProfitMargin_Pct", "AvgMarginPct"),
}


def build_standard_reports(orders: DataFrame, places: int = 2) -> dict[str, DataFrame]:
    """Return the four reports by name, built from totals aggregated in a single table scan."""
    totals_df = materialize(
        totals(
            orders,
            *_STACKED_COLUMN_SOURCES["Label"],
            *_STACKED_COLUMN_SOURCES["SubLabel"],
            places=places,
        )
    )
    return {name: build_report(totals_df) for name, build_report in REPORTS.items()}


def run_reports(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    options: LoadOptions = DEFAULT_OPTIONS,
    places: int = 2,
) -> dict[str, DataFrame]:
    """Build the reports from the table in ``output_dir``, loading it from CSV if it is missing.

    Amounts are aggregated at ``places`` decimal places. Only the totals are rounded to cents.
    """
    return build_standard_reports(
        get_or_build_clean_orders(spark, csv_path, output_dir, options), places
    )


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union reports into one table, with rows numbered by ``Position`` within each ``Report``."""
    column_mapping = {
        source: name
        for name, sources in _STACKED_COLUMN_SOURCES.items()
        for source in sources
    }
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            report.toDF(*map(column_mapping.get, report.columns)).withColumn(
                "Report", F.lit(name)
            )
            for name, report in reports.items()
        ),
    )
    position_window = Window.partitionBy("Report").orderBy(
        F.expr("if(Report in ('regional', 'category'), Revenue_USD, 0)").desc(),
        F.asc_nulls_last("Label"),
        F.desc("Orders"),
        *([F.asc_nulls_last("SubLabel")] if "SubLabel" in combined.columns else []),
    )
    output_columns = [
        name for name in _STACKED_COLUMN_SOURCES if name in combined.columns
    ]
    return combined.select(
        "Report",
        F.row_number().over(position_window).alias("Position"),
        *output_columns,
    )
