-- uses: kept_orders
WITH by_month AS (
    SELECT CustomerRegion, YearMonth, "Year", "Month", sum(Net) AS Net
    FROM kept_orders WHERE OrderDay IS NOT NULL GROUP BY ALL)
SELECT this.CustomerRegion, this.YearMonth, this.Net / 100 AS Revenue_USD,
       earlier.Net / 100 AS PriorYearRevenue_USD,
       round(10000 * (this.Net - earlier.Net) / nullif(earlier.Net, 0)) / 100 AS Growth_Pct,
       sum(this.Net) OVER (PARTITION BY this.CustomerRegion, this."Year" ORDER BY this."Month")
           / 100 AS YearToDate_USD
FROM by_month AS this
LEFT JOIN by_month AS earlier
    ON earlier.CustomerRegion IS NOT DISTINCT FROM this.CustomerRegion
   AND earlier."Year" = this."Year" - 1 AND earlier."Month" = this."Month"
