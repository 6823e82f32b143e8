-- uses: received = present_values(raw_orders)
WITH kinds AS (
    SELECT unnest(['OrderID', 'Year', 'UnitPrice', 'Quantity', 'DiscountPct', 'GrossSales',
                   'DiscountAmount', 'NetSales', 'COGS', 'Profit']) AS ColumnName, true AS IsNumber
    UNION ALL
    SELECT unnest(['OrderDate', 'Month', 'CustomerID', 'CustomerRegion', 'ProductCategory',
                   'ProductName', 'PaymentMethod', 'ShippingStatus']), false),
cells AS (
    SELECT * FROM (SELECT COLUMNS(* EXCLUDE (RowSeq, ReceivedAt))::VARCHAR FROM received)
    UNPIVOT (Cell FOR ColumnName IN (COLUMNS(*))))
SELECT ColumnName, (SELECT count(*) FROM received) AS TotalRows,
       (SELECT count(*) FROM received) - count(Cell) AS MissingValues,
       count(DISTINCT if(IsNumber AND Cell = '-0.0', '0.0', Cell)) AS DistinctValues,
       min(try_cast(Cell AS DOUBLE)) FILTER (IsNumber) AS MinNumber,
       max(try_cast(Cell AS DOUBLE)) FILTER (IsNumber) AS MaxNumber,
       (max(length(Cell)) FILTER (NOT IsNumber))::INTEGER AS MaxLength
FROM kinds LEFT JOIN cells USING (ColumnName) GROUP BY ColumnName
