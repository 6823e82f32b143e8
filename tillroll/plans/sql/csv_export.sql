-- uses: clean_orders
SELECT * EXCLUDE (YearMonth, ProfitMarginPct) REPLACE (strftime(OrderDate, '%Y-%m-%d') AS OrderDate)
FROM clean_orders
