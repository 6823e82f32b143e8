-- uses: kept_orders
SELECT ProductCategory,
       round(DiscountPct::VARCHAR::DECIMAL(38, 20) * 10000)::BIGINT AS DiscountBasisPoints,
       count(*) AS Orders, count(*) FILTER (Profit < 0) AS LossOrders,
       sum(Quantity)::BIGINT AS Units,
       sum(round(DiscountAmount * 100)::BIGINT) / 100 AS Discount_USD,
       sum(Net) / 100 AS Revenue_USD, sum(Gain) / 100 AS Profit_USD,
       round(sum(Margin) / count(Margin)) / 100 AS AvgMargin_Pct
FROM kept_orders GROUP BY ALL
