-- uses: kept_orders
SELECT CustomerRegion, ProductCategory, n AS Orders,
       Sorted[(25 * n + 99) // 100] AS P25_USD, Sorted[(50 * n + 99) // 100] AS P50_USD,
       Sorted[(75 * n + 99) // 100] AS P75_USD, Sorted[(95 * n + 99) // 100] AS P95_USD,
       Sorted[(99 * n + 99) // 100] AS P99_USD
FROM (SELECT CustomerRegion, ProductCategory, count(*) AS n,
             list(NetSales ORDER BY NetSales) AS Sorted
      FROM kept_orders GROUP BY ALL)
