-- uses: kept_orders, latest_status
WITH tracked AS (
    SELECT ProductCategory, Net,
           coalesce(latest_status.ShippingStatus, kept_orders.ShippingStatus) AS Status
    FROM kept_orders LEFT JOIN latest_status USING (OrderID))
SELECT ProductCategory, count(*) AS CompletedOrders,
       count(*) FILTER (Status = 'Returned') AS ReturnedOrders,
       round(10000 * ReturnedOrders / CompletedOrders) / 100 AS Return_Pct,
       sum(if(Status = 'Returned', Net, 0)) / 100 AS ReturnedRevenue_USD,
       sum(if(Status = 'Delivered', Net, 0)) / 100 AS KeptRevenue_USD
FROM tracked WHERE Status IN ('Delivered', 'Returned') GROUP BY ProductCategory
