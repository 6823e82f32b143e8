-- uses: kept_orders
SELECT CustomerRegion, count(OrderID) AS TotalOrders, sum(Quantity)::BIGINT AS TotalUnitsSold,
       sum(Net) / 100 AS TotalRevenue_USD, sum(Gain) / 100 AS TotalProfit_USD,
       round(sum(Margin) / count(Margin)) / 100 AS AvgProfitMargin_Pct
FROM kept_orders GROUP BY ALL ORDER BY sum(Net) DESC, CustomerRegion
