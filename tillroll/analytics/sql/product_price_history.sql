-- uses: kept_orders
WITH usual AS (
    SELECT ProductName, YearMonth, round(UnitPrice * 100)::BIGINT AS Price, count(*) AS Sold
    FROM kept_orders
    WHERE ProductName IS NOT NULL AND YearMonth IS NOT NULL AND UnitPrice IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY ProductName, YearMonth ORDER BY Sold DESC, Price) = 1),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY ProductName ORDER BY YearMonth)
              - row_number() OVER (PARTITION BY ProductName, Price ORDER BY YearMonth) AS Island
    FROM usual)
SELECT ProductName, min(YearMonth) AS FirstMonth, max(YearMonth) AS LastMonth,
       Price / 100 AS UnitPrice, sum(Sold)::BIGINT AS OrdersAtPrice,
       round(10000 * (Price - lag(Price) OVER life) / nullif(lag(Price) OVER life, 0)) / 100
           AS PriceChange_Pct
FROM islands GROUP BY ProductName, Price, Island
WINDOW life AS (PARTITION BY ProductName ORDER BY min(YearMonth))
