-- uses: first_valid_rows, kept_in_cents = in_cents(first_valid_rows)
SELECT * FROM kept_in_cents
