-- uses: kept_orders
SELECT YearMonth, count(*) FILTER (NOT Late) AS OrdersAtClose,
       coalesce(sum(Net) FILTER (NOT Late), 0) / 100 AS RevenueAtClose_USD,
       count(*) FILTER (Late) AS LateOrders,
       coalesce(sum(Net) FILTER (Late), 0) / 100 AS LateRevenue_USD,
       sum(Net) / 100 AS FinalRevenue_USD
FROM (SELECT *, ReceivedAt >= date_trunc('month', OrderDate) + INTERVAL '1 month 3 days' AS Late
      FROM kept_orders WHERE OrderDate IS NOT NULL)
GROUP BY YearMonth
