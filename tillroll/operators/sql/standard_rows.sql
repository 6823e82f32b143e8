-- Order rows in the clean table's form, valid or not.
SELECT * EXCLUDE (Placed) REPLACE (
           Placed AS OrderDate, year(Placed)::INTEGER AS "Year", strftime(Placed, '%m') AS "Month",
           coalesce(DiscountPct, 0) AS DiscountPct,
           coalesce(ShippingStatus, 'Unknown') AS ShippingStatus),
       strftime(Placed, '%Y-%m') AS YearMonth,
       CASE WHEN NetSales <> 0 THEN round_even(Profit / NetSales * 100 * 100, 0) / 100
            WHEN NetSales = 0 AND Profit <> 0 THEN 0 END AS ProfitMarginPct,
       coalesce(Quantity > 0 AND NetSales >= 0, false) AS IsValid
FROM (
    SELECT *, CASE WHEN regexp_full_match(
                            OrderDate, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                    AND OrderDate NOT LIKE '0000%'
                   THEN try_cast(OrderDate AS TIMESTAMP) END AS Placed
    FROM $rows)
