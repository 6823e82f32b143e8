-- uses: kept_orders
SELECT CustomerRegion, (ReceivedAt::DATE - OrderDay)::INTEGER AS DelayDays, count(*) AS Orders,
       sum(Net) / 100 AS Revenue_USD,
       round(10000 * sum(count(*)) OVER (PARTITION BY CustomerRegion ORDER BY DelayDays)
             / sum(count(*)) OVER (PARTITION BY CustomerRegion)) / 100 AS Arrived_Pct
FROM kept_orders WHERE OrderDay IS NOT NULL GROUP BY 1, 2
