-- uses: clean_orders
WITH bought AS (
    SELECT DISTINCT CustomerID, ProductName FROM clean_orders
    WHERE CustomerID IS NOT NULL AND ProductName IS NOT NULL),
counted AS (SELECT *, count(*) OVER (PARTITION BY ProductName) AS Buyers FROM bought)
SELECT own.ProductName,
       (row_number() OVER (PARTITION BY own.ProductName ORDER BY count(*) DESC, other.ProductName))
           ::INTEGER AS "Position",
       other.ProductName AS PartnerName, count(*) AS SharedCustomers,
       count(*) / own.Buyers AS Confidence,
       count(*) / own.Buyers / (other.Buyers / (SELECT count(DISTINCT CustomerID) FROM bought))
           AS Lift
FROM counted AS own
JOIN counted AS other ON other.CustomerID = own.CustomerID AND other.ProductName <> own.ProductName
GROUP BY own.ProductName, own.Buyers, other.ProductName, other.Buyers QUALIFY "Position" <= 5
