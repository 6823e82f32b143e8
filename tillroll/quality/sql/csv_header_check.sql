-- uses: split_lines
WITH per_file AS (
    SELECT FileName, coalesce(any_value(Names), []) AS Found,
           count(*) FILTER (NOT IsHeader) AS DataLines,
           count(*) FILTER (len(Fields) < len(Names)) AS ShortLines,
           count(*) FILTER (len(Fields) > len(Names)) AS LongLines
    FROM (SELECT DISTINCT FileName FROM order_csv_lines) LEFT JOIN split_lines USING (FileName)
    GROUP BY FileName)
SELECT FileName, len(Found)::INTEGER AS HeaderFields,
       coalesce(array_to_string(
           [n FOR n IN ['OrderID', 'OrderDate', 'CustomerID', 'CustomerRegion', 'ProductCategory',
                        'NetSales', 'Profit'] IF NOT list_contains(Found, n)], ','), '')
           AS MissingColumns,
       coalesce(array_to_string(
           [n FOR n IN Found IF n NOT IN (
               'OrderID', 'OrderDate', 'Year', 'Month', 'CustomerID', 'CustomerRegion',
               'ProductCategory', 'ProductName', 'UnitPrice', 'Quantity', 'DiscountPct',
               'GrossSales', 'DiscountAmount', 'NetSales', 'COGS', 'Profit', 'PaymentMethod',
               'ShippingStatus')], ','), '') AS ExtraColumns,
       DataLines, ShortLines, LongLines, MissingColumns = '' AND DataLines > 0 AS Passed
FROM per_file
