-- uses: csv_rows, standard_csv = standard_rows(csv_rows)
SELECT * EXCLUDE (FileName, LineNo, IsValid) FROM standard_csv
QUALIFY row_number() OVER (PARTITION BY OrderID ORDER BY FileName, LineNo) = 1 AND IsValid
