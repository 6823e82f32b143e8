-- uses: csv_rows
SELECT * EXCLUDE (LineNo) FROM csv_rows
