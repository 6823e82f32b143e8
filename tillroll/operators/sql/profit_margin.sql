-- uses: standard_orders
SELECT RowSeq, OrderID, NetSales, Profit, ProfitMarginPct FROM standard_orders
