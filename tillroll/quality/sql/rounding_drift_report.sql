-- uses: price_orders
WITH dated AS (
    SELECT DISTINCT OrderID,
           CASE WHEN regexp_full_match(
                         OrderDate, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                 AND OrderDate NOT LIKE '0000%'
                THEN strftime(try_cast(OrderDate AS TIMESTAMP), '%Y-%m') END AS YearMonth
    FROM unpriced_orders),
counted AS (
    SELECT DISTINCT OrderID, round(GrossSales * 100)::BIGINT AS Gross,
           round(NetSales * 100)::BIGINT AS Net, round(Profit * 100)::BIGINT AS Gain,
           coalesce(try_cast(DiscountPct::VARCHAR AS DECIMAL(38, 20)), 0) AS Rate
    FROM price_orders WHERE Quantity > 0 AND NetSales >= 0),
months AS (
    SELECT YearMonth, count(*) AS Orders, sum(Net)::BIGINT AS Net, sum(Gain)::BIGINT AS Gain,
           round(sum(Gross * (1 - Rate)))::BIGINT AS ExactNet,
           round(sum(Gross * (0.4 - Rate)))::BIGINT AS ExactGain
    FROM counted JOIN dated USING (OrderID) GROUP BY YearMonth)
SELECT YearMonth, Orders, ExactNet / 100 AS Revenue_USD, ExactGain / 100 AS Profit_USD,
       Net / 100 AS BookedRevenue_USD, Gain / 100 AS BookedProfit_USD,
       (Net - ExactNet) / 100 AS RevenueDrift_USD, (Gain - ExactGain) / 100 AS ProfitDrift_USD
FROM months
