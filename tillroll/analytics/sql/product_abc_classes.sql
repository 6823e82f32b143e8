-- uses: kept_orders
WITH ranked AS (
    SELECT ProductName, sum(Net) AS Own, row_number() OVER best_first AS Place,
           sum(sum(Net)) OVER best_first AS Through, sum(sum(Net)) OVER () AS Overall
    FROM kept_orders WHERE ProductName IS NOT NULL GROUP BY ProductName
    WINDOW best_first AS (ORDER BY sum(Net) DESC, ProductName))
SELECT ProductName, Place::INTEGER AS "Position", Own / 100 AS Revenue_USD,
       round(10000 * Through / nullif(Overall, 0)) / 100 AS CumulativeShare_Pct,
       CASE WHEN 100 * (Through - Own) < 80 * Overall THEN 'A'
            WHEN 100 * (Through - Own) < 95 * Overall THEN 'B' ELSE 'C' END AS RevenueClass
FROM ranked
