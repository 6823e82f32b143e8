-- uses: standard_orders
SELECT * EXCLUDE (IsValid) FROM standard_orders
QUALIFY row_number() OVER (PARTITION BY OrderID ORDER BY RowSeq) = 1 AND IsValid
