-- uses: standard_orders
SELECT RowSeq, OrderID, OrderDate FROM standard_orders
