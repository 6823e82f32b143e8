-- uses: payment_shipping
SELECT * FROM payment_shipping ORDER BY 1, 3 DESC, 2 LIMIT 10
