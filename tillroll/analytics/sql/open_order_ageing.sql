-- uses: kept_orders, latest_status
WITH aged AS (
    SELECT CustomerRegion, Net, max(OrderDay) OVER () - OrderDay AS Waited,
           coalesce(latest_status.ShippingStatus, kept_orders.ShippingStatus) AS ShippingStatus
    FROM kept_orders LEFT JOIN latest_status USING (OrderID))
SELECT CustomerRegion, ShippingStatus,
       CASE WHEN Waited > 90 THEN '91+' WHEN Waited > 30 THEN '31-90' WHEN Waited > 7 THEN '8-30'
            WHEN Waited >= 0 THEN '0-7' ELSE 'undated' END AS AgeBand,
       count(*) AS Orders, sum(Net) / 100 AS Revenue_USD, max(Waited)::INTEGER AS OldestDays
FROM aged WHERE ShippingStatus IN ('Processing', 'Shipped') GROUP BY ALL
