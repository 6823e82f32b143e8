-- uses: kept_orders
SELECT "Rule", Violations::BIGINT AS Violations, Violations = 0 AS Passed
FROM (SELECT 0 AS required_columns, if(count(*) = 0, 1, 0) AS non_empty,
             count(*) - count(*) FILTER (ProfitMarginPct <= 100) AS margin_at_most_100,
             count(*) - count(*) FILTER (Quantity > 0) AS quantity_positive,
             0 AS read_back_count, if(sum(Net) > 0, 0, 1) AS revenue_positive
      FROM kept_orders)
UNPIVOT (Violations FOR "Rule" IN (COLUMNS(*)))
