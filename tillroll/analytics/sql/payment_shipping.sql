-- uses: kept_orders
SELECT PaymentMethod, ShippingStatus, count(OrderID) AS OrderCount, sum(Net) / 100 AS NetRevenue_USD
FROM kept_orders GROUP BY ALL ORDER BY 1, 3 DESC, 2
