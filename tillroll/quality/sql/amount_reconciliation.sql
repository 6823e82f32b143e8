-- uses: clean_orders
WITH exact AS (
    SELECT OrderID, Quantity, DiscountPct::VARCHAR::DECIMAL(38, 20) AS Rate,
           round(COLUMNS('^(UnitPrice|GrossSales|DiscountAmount|NetSales|COGS|Profit)$') * 100)
               ::BIGINT
    FROM clean_orders),
checks AS (
    SELECT OrderID,
           unnest(['GrossSales', 'DiscountAmount', 'NetSales', 'COGS', 'Profit']) AS AmountName,
           unnest([GrossSales, DiscountAmount, NetSales, COGS, Profit]) AS Given,
           unnest([UnitPrice * Quantity, round(GrossSales * Rate)::BIGINT,
                   GrossSales - DiscountAmount, round(UnitPrice * Quantity * 0.60)::BIGINT,
                   NetSales - COGS]) AS Due
    FROM exact)
SELECT OrderID, AmountName, Given / 100 AS Stated, Due / 100 AS Expected,
       (Given - Due) / 100 AS Difference
FROM checks WHERE Given <> Due
