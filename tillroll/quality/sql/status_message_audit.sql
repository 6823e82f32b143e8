-- uses: standard_orders
WITH placed AS (
    SELECT OrderID, OrderDate FROM standard_orders
    QUALIFY row_number() OVER (PARTITION BY OrderID ORDER BY RowSeq) = 1),
sent AS (
    SELECT *, min(ReceivedAt) OVER (PARTITION BY UpdateID) AS FirstSeen FROM shipping_updates)
SELECT strftime(FirstSeen, '%Y-%m') AS ArrivalMonth,
       CASE WHEN sent.OrderID IS NULL OR StatusAt IS NULL OR nullif(ShippingStatus, '') IS NULL
            THEN 'incomplete'
            WHEN ShippingStatus NOT IN ('Processing', 'Shipped', 'Delivered', 'Returned')
            THEN 'unknown_status'
            WHEN placed.OrderID IS NULL THEN 'unknown_order'
            WHEN StatusAt < OrderDate THEN 'before_order'
            WHEN StatusAt > FirstSeen THEN 'after_receipt' ELSE 'sound' END AS Finding,
       count(DISTINCT UpdateID) AS Messages, count(*) - count(DISTINCT UpdateID) AS Repeats
FROM sent LEFT JOIN placed ON placed.OrderID = sent.OrderID GROUP BY 1, 2
