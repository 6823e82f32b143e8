-- uses: clean_csv_orders, published = in_cents(clean_csv_orders)
SELECT 'regional' AS Report,
       (row_number() OVER (ORDER BY sum(Net) DESC, CustomerRegion))::INTEGER AS "Position",
       CustomerRegion AS Label, NULL::VARCHAR AS SubLabel, count(OrderID) AS Orders,
       sum(Quantity)::BIGINT AS Units, sum(Net) / 100 AS Revenue_USD, sum(Gain) / 100 AS Profit_USD,
       NULL::DOUBLE AS AvgOrderValue_USD, round(sum(Margin) / count(Margin)) / 100 AS AvgMargin_Pct
FROM published GROUP BY CustomerRegion
UNION ALL
SELECT 'category', (row_number() OVER (ORDER BY sum(Net) DESC, ProductCategory))::INTEGER,
       ProductCategory, NULL, count(OrderID), NULL, sum(Net) / 100, sum(Gain) / 100,
       round(sum(Net) / count(Net)) / 100, NULL
FROM published GROUP BY ProductCategory
UNION ALL
SELECT 'payment_shipping',
       (row_number() OVER (ORDER BY PaymentMethod, count(OrderID) DESC, ShippingStatus))::INTEGER
           AS Line,
       PaymentMethod, ShippingStatus, count(OrderID), NULL, sum(Net) / 100, NULL, NULL, NULL
FROM published GROUP BY PaymentMethod, ShippingStatus QUALIFY Line <= 10
UNION ALL
SELECT 'monthly', (row_number() OVER (ORDER BY YearMonth))::INTEGER, YearMonth, NULL,
       count(OrderID), NULL, sum(Net) / 100, sum(Gain) / 100, NULL, NULL
FROM published GROUP BY YearMonth
