-- uses: kept_orders
SELECT OrderDay - Back::INTEGER AS WindowStart, ProductCategory, count(*) AS Orders,
       sum(Quantity)::BIGINT AS Units, sum(Net) / 100 AS Revenue_USD
FROM (SELECT *, unnest(range(7)) AS Back FROM kept_orders WHERE OrderDay IS NOT NULL) GROUP BY ALL
