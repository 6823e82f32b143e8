-- uses: standard_orders
SELECT RowSeq, OrderID, "Year", "Month", YearMonth FROM standard_orders
