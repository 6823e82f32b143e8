-- uses: kept_orders
SELECT ProductName,
       CASE WHEN item.UnitPrice IS NULL THEN 'unlisted' WHEN count(RowSeq) = 0 THEN 'unsold'
            ELSE 'listed' END AS Listing,
       item.UnitPrice AS ListPrice, count(RowSeq) AS Orders,
       if(ListPrice IS NULL, NULL, count(*) FILTER (sale.UnitPrice < item.UnitPrice)) AS BelowList,
       if(ListPrice IS NULL, NULL, count(*) FILTER (sale.UnitPrice > item.UnitPrice)) AS AboveList,
       if(ListPrice IS NULL, NULL,
          count(RowSeq) FILTER (sale.ProductCategory IS DISTINCT FROM item.ProductCategory))
           AS WrongCategory,
       if(ListPrice IS NULL, NULL,
          coalesce(sum(round((sale.UnitPrice - item.UnitPrice) * 100)::BIGINT * Quantity), 0) / 100)
           AS PriceGap_USD
FROM kept_orders AS sale FULL JOIN product_catalog AS item USING (ProductName)
WHERE ProductName IS NOT NULL GROUP BY ProductName, item.UnitPrice
