-- uses: kept_orders
WITH buyers AS (
    SELECT sum(Net) AS Spent,
           1 + 10 * (row_number() OVER (ORDER BY sum(Net) DESC, CustomerID) - 1) // count(*) OVER ()
               AS Tenth
    FROM kept_orders WHERE CustomerID IS NOT NULL GROUP BY CustomerID)
SELECT Tenth::INTEGER AS Decile, count(*) AS Customers, sum(Spent) / 100 AS Revenue_USD,
       min(Spent) / 100 AS MinRevenue_USD,
       round(10000 * sum(sum(Spent)) OVER (ORDER BY Tenth) / nullif(sum(sum(Spent)) OVER (), 0))
           / 100 AS CumulativeShare_Pct
FROM buyers GROUP BY Tenth
