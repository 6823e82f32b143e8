-- uses: csv_cells
SELECT FileName, LineNo,
       max(AsWhole) FILTER (Name = 'OrderID') AS OrderID,
       max(AsText) FILTER (Name = 'OrderDate') AS OrderDate,
       try_cast(max(AsWhole) FILTER (Name = 'Year') AS INTEGER) AS "Year",
       max(AsText) FILTER (Name = 'Month') AS "Month",
       max(AsText) FILTER (Name = 'CustomerID') AS CustomerID,
       max(AsText) FILTER (Name = 'CustomerRegion') AS CustomerRegion,
       max(AsText) FILTER (Name = 'ProductCategory') AS ProductCategory,
       max(AsText) FILTER (Name = 'ProductName') AS ProductName,
       max(AsReal) FILTER (Name = 'UnitPrice') AS UnitPrice,
       max(AsWhole) FILTER (Name = 'Quantity') AS Quantity,
       max(AsReal) FILTER (Name = 'DiscountPct') AS DiscountPct,
       max(AsReal) FILTER (Name = 'GrossSales') AS GrossSales,
       max(AsReal) FILTER (Name = 'DiscountAmount') AS DiscountAmount,
       max(AsReal) FILTER (Name = 'NetSales') AS NetSales,
       max(AsReal) FILTER (Name = 'COGS') AS COGS,
       max(AsReal) FILTER (Name = 'Profit') AS Profit,
       max(AsText) FILTER (Name = 'PaymentMethod') AS PaymentMethod,
       max(AsText) FILTER (Name = 'ShippingStatus') AS ShippingStatus
FROM csv_cells GROUP BY FileName, LineNo
