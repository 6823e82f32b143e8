SELECT OrderID + 1 AS GapStart, Upcoming - 1 AS GapEnd, Upcoming - OrderID - 1 AS MissingIDs
FROM (SELECT OrderID, lead(OrderID) OVER (ORDER BY OrderID) AS Upcoming FROM raw_orders)
WHERE Upcoming - OrderID > 1
