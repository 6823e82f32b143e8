-- uses: kept_orders
SELECT OrderID, min(OrderID) OVER purchase AS OriginalOrderID, count(*) OVER purchase AS GroupSize,
       CustomerID, OrderDay, NetSales
FROM kept_orders
WHERE OrderID IS NOT NULL AND CustomerID IS NOT NULL AND ProductName IS NOT NULL
  AND OrderDay IS NOT NULL
WINDOW purchase AS (PARTITION BY CustomerID, ProductName, Quantity, NetSales, OrderDay)
QUALIFY OrderID > OriginalOrderID
