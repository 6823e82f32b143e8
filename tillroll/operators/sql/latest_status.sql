SELECT OrderID, ShippingStatus, StatusAt, UpdateID FROM shipping_updates
WHERE OrderID IS NOT NULL AND StatusAt IS NOT NULL AND ShippingStatus <> ''
QUALIFY row_number() OVER (PARTITION BY OrderID ORDER BY StatusAt DESC, UpdateID DESC) = 1
