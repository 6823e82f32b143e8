-- uses: monthly_trend
SELECT * EXCLUDE (TotalUnits, AvgMarginPct) FROM monthly_trend ORDER BY 1
