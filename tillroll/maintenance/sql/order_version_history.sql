-- uses: clean_orders, changes = present_values(order_corrections)
WITH states AS (
    SELECT OrderID, ChangeID, ChangedAt AS ValidFrom, IsDeleted, CustomerRegion, Quantity, NetSales
    FROM changes
    UNION
    SELECT OrderID, NULL, NULL, false, CustomerRegion, Quantity, NetSales FROM clean_orders)
SELECT OrderID, (row_number() OVER life)::INTEGER AS "Version", ChangeID, ValidFrom,
       lead(ValidFrom) OVER life AS ValidTo, IsDeleted,
       row_number() OVER life = count(*) OVER (PARTITION BY OrderID) AS IsLatest,
       CustomerRegion, Quantity, NetSales
FROM states WHERE OrderID IS NOT NULL
WINDOW life AS (PARTITION BY OrderID ORDER BY ValidFrom NULLS FIRST, ChangeID)
