-- uses: kept_orders
WITH delivered AS (
    SELECT CustomerRegion, YearMonth, OrderID, min(StatusAt::DATE - OrderDay)::INTEGER AS Took
    FROM kept_orders JOIN shipping_updates AS scan USING (OrderID)
    WHERE scan.ShippingStatus = 'Delivered' AND StatusAt >= OrderDate GROUP BY ALL)
SELECT CustomerRegion, YearMonth, count(*) AS DeliveredOrders,
       round(100 * sum(Took) / count(*)) / 100 AS AvgDays,
       list(Took ORDER BY Took)[(count(*) + 1) // 2] AS MedianDays,
       list(Took ORDER BY Took)[(9 * count(*) + 9) // 10] AS P90Days
FROM delivered GROUP BY CustomerRegion, YearMonth
