-- uses: kept_orders
SELECT CustomerRegion,
       (row_number() OVER (PARTITION BY CustomerRegion ORDER BY sum(Net) DESC, ProductName))
           ::INTEGER AS "Position",
       ProductName, count(*) AS Orders, sum(Quantity)::BIGINT AS Units,
       sum(Net) / 100 AS Revenue_USD, sum(Gain) / 100 AS Profit_USD
FROM kept_orders WHERE ProductName IS NOT NULL GROUP BY CustomerRegion, ProductName
QUALIFY "Position" <= 5
