-- uses: received = present_values(raw_orders), standard_feed = standard_rows(received)
SELECT * FROM standard_feed
