-- uses: clean_orders
SELECT * REPLACE (
    CASE WHEN max(OrderDate::DATE) OVER () - max(OrderDate::DATE) OVER (PARTITION BY CustomerID) > 365
         THEN NULL ELSE CustomerID END AS CustomerID)
FROM clean_orders
