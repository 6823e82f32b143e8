-- uses: kept_orders
WITH buyers AS (
    SELECT CustomerID, min(OrderDay) AS FirstOrderDay, max(OrderDay) AS LastOrderDay,
           (max(max(OrderDay)) OVER () - max(OrderDay))::INTEGER AS RecencyDays,
           count(*) AS Orders, sum(Net) / 100 AS Revenue_USD
    FROM kept_orders WHERE CustomerID IS NOT NULL AND OrderDay IS NOT NULL GROUP BY CustomerID)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY RecencyDays DESC) - 1) // count(*) OVER ())::INTEGER
           AS RecencyScore,
       (1 + 5 * (rank() OVER (ORDER BY buyers.Orders) - 1) // count(*) OVER ())::INTEGER
           AS FrequencyScore,
       (1 + 5 * (rank() OVER (ORDER BY Revenue_USD) - 1) // count(*) OVER ())::INTEGER
           AS MonetaryScore
FROM buyers
