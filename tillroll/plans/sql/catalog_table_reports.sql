-- uses: regional_sales, category_profitability, monthly_trend
SELECT 'regional' AS Report,
       (row_number() OVER (ORDER BY TotalRevenue_USD DESC, CustomerRegion))::INTEGER AS "Position",
       CustomerRegion AS Label, TotalOrders AS Orders, TotalUnitsSold AS Units,
       TotalRevenue_USD AS Revenue_USD, TotalProfit_USD AS Profit_USD,
       NULL::DOUBLE AS AvgOrderValue_USD, AvgProfitMargin_Pct AS AvgMargin_Pct
FROM regional_sales
UNION ALL
SELECT 'category',
       (row_number() OVER (ORDER BY CategoryRevenue_USD DESC, ProductCategory))::INTEGER,
       ProductCategory, TotalOrders, UnitsSold, CategoryRevenue_USD, TotalProfit_USD,
       AvgOrderValue_USD, NULL
FROM category_profitability
UNION ALL
SELECT 'monthly', (row_number() OVER (ORDER BY YearMonth))::INTEGER, YearMonth, MonthlyOrders,
       TotalUnits, MonthlyRevenue_USD, MonthlyProfit_USD, NULL, AvgMarginPct
FROM monthly_trend
