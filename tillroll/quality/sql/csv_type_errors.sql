-- uses: csv_cells, csv_rows, standard_csv = standard_rows(csv_rows)
SELECT FileName, Name AS ColumnName, AsText AS BadValue, count(*) AS Occurrences
FROM csv_cells JOIN standard_csv USING (FileName, LineNo)
WHERE AsText IS NOT NULL
  AND CASE WHEN Name IN ('OrderID', 'Quantity') THEN AsWhole IS NULL
           WHEN Name = 'Year' THEN try_cast(AsWhole AS INTEGER) IS NULL
           WHEN Name = 'OrderDate' THEN OrderDate IS NULL
           WHEN Name IN ('UnitPrice', 'DiscountPct', 'GrossSales', 'DiscountAmount', 'NetSales',
                         'COGS', 'Profit') THEN AsReal IS NULL END
GROUP BY ALL
