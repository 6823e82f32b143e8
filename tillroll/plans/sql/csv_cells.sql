-- uses: split_lines
-- One row for each header name of each line that fits, with the text and its numeric readings.
WITH cells AS (
    SELECT FileName, LineNo, Name, Fields[list_position(Names, Name)] AS Given
    FROM split_lines, unnest(list_distinct(Names)) AS header(Name)
    WHERE NOT IsHeader AND len(Fields) <= len(Names)),
texts AS (
    SELECT *, CASE WHEN Given NOT IN (
               '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
               '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
           THEN Given END AS AsText,
           CASE WHEN regexp_full_match(Given, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
           THEN trim(Given) END AS Digits
    FROM cells)
SELECT FileName, LineNo, Name, AsText,
       CASE WHEN isfinite(try_cast(Digits AS DOUBLE)) THEN try_cast(Digits AS DOUBLE) END AS AsReal,
       CASE WHEN try_cast(Digits AS DECIMAL(38, 18)) % 1 = 0
            THEN try_cast(try_cast(Digits AS DECIMAL(38, 18)) AS BIGINT) END AS AsWhole
FROM texts
