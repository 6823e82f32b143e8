-- uses: category_profitability
SELECT * EXCLUDE (UnitsSold) FROM category_profitability
ORDER BY CategoryRevenue_USD DESC, ProductCategory
