-- uses: clean_orders
WITH centred AS (
    SELECT ProductCategory, DiscountPct, Quantity,
           DiscountPct - favg(DiscountPct) OVER category AS dx,
           Quantity - avg(Quantity) OVER category AS dy
    FROM clean_orders WHERE DiscountPct >= 0 AND DiscountPct < 1
    WINDOW category AS (PARTITION BY ProductCategory)),
fitted AS (
    SELECT ProductCategory, count(*) AS Orders, favg(DiscountPct) AS x, avg(Quantity) AS y,
           if(count(DISTINCT DiscountPct) > 1, fsum(dx * dy) / fsum(dx * dx), NULL) AS Rise,
           if(count(DISTINCT Quantity) > 1, fsum(dx * dy) / fsum(dy * dy), NULL) AS Run
    FROM centred GROUP BY ProductCategory)
SELECT ProductCategory, fitted.Orders, round(y - Rise * x, 10) AS Intercept,
       round(Rise, 10) AS Slope, round(Rise * Run, 10) AS RSquared
FROM fitted
