-- uses: kept_orders
WITH by_month AS (
    SELECT YearMonth, date_trunc('month', OrderDay) AS Start, sum(Net) AS Net
    FROM kept_orders WHERE OrderDay IS NOT NULL GROUP BY ALL)
SELECT this.YearMonth, this.Net / 100 AS MonthlyRevenue_USD, earlier.Net / 100 AS PrevRevenue_USD,
       round(10000 * (this.Net - earlier.Net) / nullif(earlier.Net, 0)) / 100 AS RevenueGrowth_Pct
FROM by_month AS this LEFT JOIN by_month AS earlier ON earlier.Start = this.Start - INTERVAL 1 MONTH
ORDER BY 1
