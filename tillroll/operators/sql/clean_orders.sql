-- uses: first_valid_rows
SELECT * EXCLUDE (RowSeq, ReceivedAt) FROM first_valid_rows
