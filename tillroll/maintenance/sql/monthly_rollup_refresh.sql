-- uses: corrections_upsert, corrected = in_cents(corrections_upsert)
SELECT CustomerRegion, YearMonth, count(OrderID) AS Orders, sum(Quantity)::BIGINT AS Units,
       sum(Net) / 100 AS Revenue_USD, sum(Gain) / 100 AS Profit_USD,
       round(sum(Margin) / count(Margin)) / 100 AS AvgMargin_Pct
FROM corrected GROUP BY ALL
