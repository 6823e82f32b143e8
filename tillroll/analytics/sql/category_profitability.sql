-- uses: kept_orders
SELECT ProductCategory, count(DISTINCT OrderID) AS TotalOrders, sum(Quantity)::BIGINT AS UnitsSold,
       sum(Net) / 100 AS CategoryRevenue_USD,
       round(sum(Net) / count(Net)) / 100 AS AvgOrderValue_USD, sum(Gain) / 100 AS TotalProfit_USD
FROM kept_orders GROUP BY ALL ORDER BY sum(Net) DESC, ProductCategory
