-- uses: kept_orders
SELECT OrderID, CustomerID, OrderDate, row_number() OVER history AS OrderNumber,
       (OrderDay - lag(OrderDay) OVER history)::INTEGER AS DaysSincePrevious,
       sum(Net) OVER history / 100 AS RunningRevenue_USD
FROM kept_orders WHERE CustomerID IS NOT NULL AND OrderDay IS NOT NULL
WINDOW history AS (PARTITION BY CustomerID ORDER BY OrderDate, OrderID NULLS LAST)
