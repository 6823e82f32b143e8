-- uses: received = present_values(raw_orders)
SELECT * FROM received WHERE Quantity > 0 AND NetSales >= 0
