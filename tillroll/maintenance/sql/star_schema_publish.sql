-- uses: first_valid_rows
WITH firsts AS (
    SELECT *, min(RowSeq) OVER (PARTITION BY CustomerID) AS CustomerSeq,
           min(RowSeq) OVER (PARTITION BY ProductCategory, ProductName) AS ProductSeq,
           min(RowSeq) OVER (PARTITION BY CustomerRegion) AS RegionSeq
    FROM first_valid_rows)
SELECT OrderID, coalesce(strftime(OrderDate, '%Y%m%d')::INTEGER, 0) AS DateKey, YearMonth,
       dense_rank() OVER (ORDER BY CustomerSeq) AS CustomerKey, CustomerID,
       dense_rank() OVER (ORDER BY ProductSeq) AS ProductKey, ProductCategory, ProductName,
       dense_rank() OVER (ORDER BY RegionSeq) AS RegionKey, CustomerRegion,
       Quantity, NetSales, Profit
FROM firsts
