-- uses: standard_orders
SELECT ReceivedAt::DATE AS ArrivalDay, count(*) AS ReceivedRows,
       count(*) - count(OrderID) AS MissingIDs, count(*) FILTER (NOT IsValid) AS InvalidRows,
       count(*) - count(OrderDate) AS UndatedRows,
       count(*) FILTER (ReceivedAt::DATE - OrderDate::DATE > 7) AS LateRows
FROM standard_orders GROUP BY 1
