-- uses: csv_cells, csv_rows, standard_csv = standard_rows(csv_rows)
WITH kept AS (
    SELECT * FROM standard_csv
    QUALIFY row_number() OVER (PARTITION BY OrderID ORDER BY FileName, LineNo) = 1 AND IsValid),
extras AS (
    SELECT * FROM csv_cells
    WHERE AsText IS NOT NULL AND Name NOT IN (
        '', 'OrderID', 'OrderDate', 'Year', 'Month', 'CustomerID', 'CustomerRegion',
        'ProductCategory', 'ProductName', 'UnitPrice', 'Quantity', 'DiscountPct', 'GrossSales',
        'DiscountAmount', 'NetSales', 'COGS', 'Profit', 'PaymentMethod', 'ShippingStatus',
        'YearMonth', 'ProfitMarginPct'))
SELECT OrderID, CustomerRegion, YearMonth, NetSales, Name AS ExtraColumn, AsText AS ExtraValue
FROM kept LEFT JOIN extras USING (FileName, LineNo)
