-- uses: clean_orders, changes = present_values(order_corrections)
-- uses: standard_changes = standard_rows(changes)
WITH winners AS (
    SELECT * FROM standard_changes WHERE OrderID IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY OrderID ORDER BY ChangedAt DESC, ChangeID DESC) = 1)
SELECT *, NULL::BIGINT AS LastChangeID FROM clean_orders ANTI JOIN winners USING (OrderID)
UNION ALL
SELECT * EXCLUDE (ChangeID, ChangedAt, ReceivedAt, IsDeleted, IsValid), ChangeID
FROM winners WHERE IsValid AND NOT IsDeleted
