"""The regional, category and monthly reports as Spark SQL against a catalog table."""

from pyspark.sql import DataFrame

from tillroll.sources.catalog import OrdersTable

_ORDERS_IN_CENTS_CTE = """
WITH orders_in_cents AS (
    SELECT *,
           bigint(rint(NetSales * 100)) AS revenue,
           bigint(rint(Profit * 100)) AS earned,
           bigint(rint(ProfitMarginPct * 100)) AS margin
    FROM IDENTIFIER(:orders)
)
"""


def _build_mean_sql(hundredths_column: str) -> str:
    sum_sql = f"cast(sum({hundredths_column}) AS decimal(20, 0))"
    return f"double(round({sum_sql} / nullif(count({hundredths_column}), 0))) / 100"


SQL_REPORTS = {
    "regional": f"""{_ORDERS_IN_CENTS_CTE}
        SELECT CustomerRegion, count(OrderID) AS TotalOrders, sum(Quantity) AS TotalUnitsSold,
               sum(revenue) / 100 AS TotalRevenue_USD, sum(earned) / 100 AS TotalProfit_USD,
               {_build_mean_sql("margin")} AS AvgProfitMargin_Pct
        FROM orders_in_cents GROUP BY ALL
        ORDER BY TotalRevenue_USD DESC, CustomerRegion NULLS LAST""",
    "category": f"""{_ORDERS_IN_CENTS_CTE}
        SELECT ProductCategory, count(OrderID) AS TotalOrders, sum(Quantity) AS UnitsSold,
               sum(revenue) / 100 AS CategoryRevenue_USD, {_build_mean_sql("revenue")} AS AvgOrderValue_USD,
               sum(earned) / 100 AS TotalProfit_USD
        FROM orders_in_cents GROUP BY ALL
        ORDER BY CategoryRevenue_USD DESC, ProductCategory NULLS LAST""",
    "monthly": f"""{_ORDERS_IN_CENTS_CTE}
        SELECT YearMonth, count(OrderID) AS MonthlyOrders, sum(Quantity) AS TotalUnits,
               sum(revenue) / 100 AS MonthlyRevenue_USD, sum(earned) / 100 AS MonthlyProfit_USD,
               {_build_mean_sql("margin")} AS AvgMarginPct
        FROM orders_in_cents GROUP BY ALL
        ORDER BY YearMonth NULLS LAST""",
}


def run_sql_reports(table: OrdersTable) -> dict[str, DataFrame]:
    """Run the three SQL reports against the table's qualified name and return them by name."""
    return {
        name: table.spark.sql(sql, {"orders": table.name})
        for name, sql in SQL_REPORTS.items()
    }
