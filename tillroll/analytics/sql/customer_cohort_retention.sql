-- uses: kept_orders
WITH placed AS (
    SELECT *, min(YearMonth) OVER buyer AS CohortMonth,
           datediff('month', min(OrderDay) OVER buyer, OrderDay)::INTEGER AS MonthsSince
    FROM kept_orders WHERE CustomerID IS NOT NULL AND OrderDay IS NOT NULL
    WINDOW buyer AS (PARTITION BY CustomerID)),
cohorts AS (SELECT CohortMonth, count(DISTINCT CustomerID) AS CohortSize FROM placed GROUP BY ALL)
SELECT CohortMonth, MonthsSince, CohortSize, count(DISTINCT CustomerID) AS ActiveCustomers,
       round(10000 * ActiveCustomers / CohortSize) / 100 AS Retention_Pct,
       sum(Net) / 100 AS Revenue_USD
FROM placed JOIN cohorts USING (CohortMonth) GROUP BY 1, 2, 3
