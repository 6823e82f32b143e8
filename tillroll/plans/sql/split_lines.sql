-- Every non-empty line with its fields and its file's header.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY FileName ORDER BY LineNo) = 1 AS IsHeader
    FROM order_csv_lines WHERE LineText <> ''),
split AS (
    SELECT FileName, LineNo, IsHeader,
           [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(
                CASE WHEN IsHeader THEN ltrim(LineText, chr(65279)) ELSE LineText END || ',',
                '("(?:[^"]|"")*"|[^,]*),', 1)] AS Fields
    FROM numbered)
SELECT split.*, head.Fields AS Names
FROM split JOIN split AS head ON head.FileName = split.FileName AND head.IsHeader
