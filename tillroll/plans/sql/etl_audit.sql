-- uses: csv_rows, clean_csv_orders
SELECT Loaded AS RowsLoaded, Loaded - Ids AS DuplicatesRemoved, Ids - Kept AS InvalidRemoved,
       Kept AS RowsKept
FROM (SELECT (SELECT count(*) FROM csv_rows) AS Loaded,
             (SELECT count(*) FROM (SELECT DISTINCT OrderID FROM csv_rows)) AS Ids,
             (SELECT count(*) FROM clean_csv_orders) AS Kept)
