WITH spellings AS (
    SELECT ColumnName, Spelling, count(*) AS Occurrences,
           regexp_replace(trim(lower(nfc_normalize(Spelling)), ' '), ' +', ' ', 'g') AS Plain
    FROM raw_orders
    UNPIVOT (Spelling FOR ColumnName IN (
        CustomerRegion, ProductCategory, ProductName, PaymentMethod, ShippingStatus))
    WHERE Spelling <> '' GROUP BY ColumnName, Spelling)
SELECT ColumnName, Spelling, Occurrences,
       first(Spelling) OVER (PARTITION BY ColumnName, Plain ORDER BY Occurrences DESC, Spelling)
           AS Preferred
FROM spellings QUALIFY count(*) OVER (PARTITION BY ColumnName, Plain) > 1
