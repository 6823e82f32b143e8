-- uses: latest_status
SELECT latest_status.*, min(sent.StatusAt) AS FirstStatusAt,
       count(DISTINCT sent.UpdateID) AS Updates
FROM latest_status JOIN shipping_updates AS sent USING (OrderID)
WHERE sent.StatusAt IS NOT NULL AND sent.ShippingStatus <> '' GROUP BY ALL
