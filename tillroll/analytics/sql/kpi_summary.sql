-- uses: kept_orders
SELECT count(OrderID) AS TotalOrders, sum(Quantity)::BIGINT AS TotalUnitsSold,
       sum(Net) / 100 AS TotalRevenue_USD, sum(Gain) / 100 AS TotalProfit_USD,
       round(sum(Net) / count(Net)) / 100 AS AvgOrderValue_USD,
       round(sum(Margin) / count(Margin)) / 100 AS AvgProfitMargin_Pct
FROM kept_orders
