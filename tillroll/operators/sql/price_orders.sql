WITH exact AS (
    SELECT *, try_cast(UnitPrice::VARCHAR AS DECIMAL(18, 2)) * Quantity AS Gross,
           coalesce(try_cast(DiscountPct::VARCHAR AS DECIMAL(38, 20)), 0) AS Rate
    FROM unpriced_orders),
rounded AS (
    SELECT *, (Gross * 100)::BIGINT AS Listed, round(Gross * Rate * 100)::BIGINT AS Off,
           round(Gross * 60)::BIGINT AS Cost
    FROM exact)
SELECT OrderID, UnitPrice, Quantity, DiscountPct, Listed / 100 AS GrossSales,
       Off / 100 AS DiscountAmount, (Listed - Off) / 100 AS NetSales, Cost / 100 AS COGS,
       (Listed - Off - Cost) / 100 AS Profit
FROM rounded
