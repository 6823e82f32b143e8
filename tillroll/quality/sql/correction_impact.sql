-- uses: kept_orders, corrections_upsert, corrected = in_cents(corrections_upsert)
WITH sides AS (
    SELECT was.YearMonth, was.Net AS Earlier, 0 AS Later,
           CASE WHEN becomes.Net IS NULL THEN 'cancelled'
                WHEN becomes.YearMonth IS DISTINCT FROM was.YearMonth THEN 'moved' END AS Step
    FROM kept_orders AS was
    LEFT JOIN corrected AS becomes ON becomes.OrderID IS NOT DISTINCT FROM was.OrderID
    UNION ALL
    SELECT becomes.YearMonth, 0, becomes.Net,
           CASE WHEN was.Net IS NULL THEN 'added'
                WHEN becomes.YearMonth IS DISTINCT FROM was.YearMonth THEN 'moved' END
    FROM corrected AS becomes
    LEFT JOIN kept_orders AS was ON becomes.OrderID IS NOT DISTINCT FROM was.OrderID)
SELECT YearMonth, sum(Earlier) / 100 AS Before_USD,
       sum(if(Step = 'cancelled', Later - Earlier, 0)) / 100 AS Cancelled_USD,
       sum(if(Step IS NULL, Later - Earlier, 0)) / 100 AS Restated_USD,
       sum(if(Step = 'moved', Later - Earlier, 0)) / 100 AS Moved_USD,
       sum(if(Step = 'added', Later - Earlier, 0)) / 100 AS Added_USD, sum(Later) / 100 AS After_USD
FROM sides GROUP BY YearMonth
