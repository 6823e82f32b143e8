-- uses: clean_orders
SELECT placed.OrderID, CustomerRegion, OrderDate, min(StatusAt) AS DeliveredAt,
       count(StatusAt) > 0 AS Confirmed
FROM clean_orders AS placed
LEFT JOIN shipping_updates AS scan
    ON scan.OrderID = placed.OrderID AND scan.ShippingStatus = 'Delivered'
   AND StatusAt BETWEEN OrderDate AND OrderDate + INTERVAL 14 DAY
WHERE placed.OrderID IS NOT NULL AND OrderDate IS NOT NULL
  AND placed.ShippingStatus IN ('Processing', 'Shipped')
GROUP BY ALL
