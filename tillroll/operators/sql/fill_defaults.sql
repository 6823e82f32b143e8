-- uses: standard_orders
SELECT RowSeq, OrderID, DiscountPct, ShippingStatus FROM standard_orders
