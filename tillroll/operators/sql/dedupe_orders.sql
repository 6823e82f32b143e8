-- uses: received = present_values(raw_orders)
SELECT * FROM received WHERE RowSeq IN (SELECT min(RowSeq) FROM received GROUP BY OrderID)
