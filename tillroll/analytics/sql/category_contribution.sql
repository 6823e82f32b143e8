-- uses: kept_orders
SELECT ProductCategory, sum(Net) / 100 AS CategoryRevenue_USD,
       round(10000 * sum(Net) / nullif(sum(sum(Net)) OVER (), 0)) / 100 AS RevenueShare_Pct
FROM kept_orders GROUP BY ProductCategory
