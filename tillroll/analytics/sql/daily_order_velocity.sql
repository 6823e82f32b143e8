-- uses: kept_orders
WITH by_day AS (
    SELECT CustomerRegion, OrderDay, count(*) AS Placed, sum(Net) AS Net
    FROM kept_orders WHERE OrderDay IS NOT NULL GROUP BY ALL),
calendar AS (
    SELECT CustomerRegion,
           unnest(generate_series(min(OrderDay), max(OrderDay), INTERVAL 1 DAY))::DATE AS OrderDay
    FROM by_day GROUP BY CustomerRegion),
recent AS (
    SELECT calendar.*, calendar.OrderDay - by_day.OrderDay AS Ago, Placed, Net
    FROM calendar
    LEFT JOIN by_day ON by_day.CustomerRegion IS NOT DISTINCT FROM calendar.CustomerRegion
                    AND calendar.OrderDay - by_day.OrderDay BETWEEN 0 AND 27)
SELECT CustomerRegion, OrderDay,
       sum(if(Ago < 1, Placed, 0))::BIGINT AS Orders, sum(if(Ago < 1, Net, 0)) / 100 AS Revenue_USD,
       sum(if(Ago < 7, Placed, 0))::BIGINT AS Orders7d,
       sum(if(Ago < 7, Net, 0)) / 100 AS Revenue7d_USD,
       sum(if(Ago < 28, Placed, 0))::BIGINT AS Orders28d,
       sum(if(Ago < 28, Net, 0)) / 100 AS Revenue28d_USD
FROM recent GROUP BY ALL
