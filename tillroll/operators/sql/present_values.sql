-- Order rows with NaN and empty text as null.
SELECT * REPLACE (
    nullif(OrderDate, '') AS OrderDate, nullif("Month", '') AS "Month",
    nullif(CustomerID, '') AS CustomerID, nullif(CustomerRegion, '') AS CustomerRegion,
    nullif(ProductCategory, '') AS ProductCategory, nullif(ProductName, '') AS ProductName,
    nullif(PaymentMethod, '') AS PaymentMethod, nullif(ShippingStatus, '') AS ShippingStatus,
    if(isnan(UnitPrice), NULL, UnitPrice) AS UnitPrice,
    if(isnan(DiscountPct), NULL, DiscountPct) AS DiscountPct,
    if(isnan(GrossSales), NULL, GrossSales) AS GrossSales,
    if(isnan(DiscountAmount), NULL, DiscountAmount) AS DiscountAmount,
    if(isnan(NetSales), NULL, NetSales) AS NetSales,
    if(isnan(COGS), NULL, COGS) AS COGS,
    if(isnan(Profit), NULL, Profit) AS Profit)
FROM $rows
