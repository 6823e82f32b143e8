-- uses: kept_orders
SELECT count(*) AS TotalOrders, sum(Net) / 100 AS TotalRevenue_USD FROM kept_orders
