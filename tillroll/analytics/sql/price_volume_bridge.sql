-- uses: kept_orders
WITH sold AS (
    SELECT ProductCategory, ProductName, "Year", sum(Quantity) AS Units, sum(Net) AS Net
    FROM kept_orders WHERE "Year" IS NOT NULL GROUP BY ALL)
SELECT coalesce(this.ProductCategory, earlier.ProductCategory) AS ProductCategory,
       coalesce(this."Year", earlier."Year" + 1) AS "Year",
       sum(earlier.Net) / 100 AS PriorRevenue_USD, sum(this.Net) / 100 AS Revenue_USD,
       round(coalesce(fsum((this.Units - earlier.Units) * earlier.Net / earlier.Units), 0) / 100, 6)
           AS VolumeEffect_USD,
       round(coalesce(fsum(this.Net - this.Units * earlier.Net / earlier.Units), 0) / 100, 6)
           AS PriceEffect_USD,
       sum(if(earlier.Net IS NULL, this.Net, 0)) / 100 AS NewProducts_USD,
       sum(if(this.Net IS NULL, earlier.Net, 0)) / 100 AS LostProducts_USD
FROM sold AS this
FULL JOIN sold AS earlier
    ON earlier."Year" + 1 = this."Year"
   AND earlier.ProductCategory IS NOT DISTINCT FROM this.ProductCategory
   AND earlier.ProductName IS NOT DISTINCT FROM this.ProductName
GROUP BY 1, 2 HAVING count(this.Net) > 0 AND count(earlier.Net) > 0
