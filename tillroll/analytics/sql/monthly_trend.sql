-- uses: kept_orders
SELECT YearMonth, count(OrderID) AS MonthlyOrders, sum(Quantity)::BIGINT AS TotalUnits,
       sum(Net) / 100 AS MonthlyRevenue_USD, sum(Gain) / 100 AS MonthlyProfit_USD,
       round(sum(Margin) / count(Margin)) / 100 AS AvgMarginPct
FROM kept_orders GROUP BY ALL ORDER BY 1
