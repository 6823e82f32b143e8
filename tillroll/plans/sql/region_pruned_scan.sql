-- uses: clean_orders
SELECT OrderID, OrderDate, CustomerRegion, NetSales, Profit
FROM clean_orders WHERE CustomerRegion IN ('Coral-Rim', 'Ports/Free Zone')
