-- uses: received = present_values(raw_orders)
SELECT RowSeq, OrderID, min(RowSeq) OVER (PARTITION BY OrderID) AS FirstRowSeq,
       CASE WHEN RowSeq <> FirstRowSeq THEN 'duplicate'
            WHEN Quantity IS NULL THEN 'missing_quantity'
            WHEN Quantity <= 0 THEN 'nonpositive_quantity'
            WHEN NetSales IS NULL THEN 'missing_net_sales'
            WHEN NetSales < 0 THEN 'negative_net_sales' END AS Reason
FROM received QUALIFY Reason IS NOT NULL
