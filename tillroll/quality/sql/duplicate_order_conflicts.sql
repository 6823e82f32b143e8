-- uses: received = present_values(raw_orders)
WITH copies AS (
    SELECT OrderID, count(*) AS Copies,
           NOT arg_min(Valid, RowSeq) AND bool_or(Valid) AS ValidCopyLost
    FROM (SELECT *, coalesce(Quantity > 0 AND NetSales >= 0, false) AS Valid FROM received)
    GROUP BY OrderID HAVING OrderID IS NOT NULL AND count(*) > 1),
variants AS (
    SELECT DISTINCT * EXCLUDE (RowSeq, ReceivedAt) FROM received SEMI JOIN copies USING (OrderID)),
compared AS (
    SELECT OrderID, count(*) AS Versions, count(DISTINCT [COLUMNS(* EXCLUDE (OrderID))]) > 1
    FROM variants GROUP BY OrderID)
SELECT OrderID, Copies, Versions,
       concat_ws(',',
           if(OrderDate, 'OrderDate', NULL), if("Year", 'Year', NULL), if("Month", 'Month', NULL),
           if(CustomerID, 'CustomerID', NULL), if(CustomerRegion, 'CustomerRegion', NULL),
           if(ProductCategory, 'ProductCategory', NULL), if(ProductName, 'ProductName', NULL),
           if(UnitPrice, 'UnitPrice', NULL), if(Quantity, 'Quantity', NULL),
           if(DiscountPct, 'DiscountPct', NULL), if(GrossSales, 'GrossSales', NULL),
           if(DiscountAmount, 'DiscountAmount', NULL), if(NetSales, 'NetSales', NULL),
           if(COGS, 'COGS', NULL), if(Profit, 'Profit', NULL),
           if(PaymentMethod, 'PaymentMethod', NULL), if(ShippingStatus, 'ShippingStatus', NULL))
           AS DifferingColumns,
       ValidCopyLost
FROM copies JOIN compared USING (OrderID)
