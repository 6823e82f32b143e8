-- Clean rows with their day, and with revenue, profit and margin as whole hundredths.
SELECT *, OrderDate::DATE AS OrderDay, round(NetSales * 100)::BIGINT AS Net,
       round(Profit * 100)::BIGINT AS Gain, round(ProfitMarginPct * 100)::BIGINT AS Margin
FROM $rows
