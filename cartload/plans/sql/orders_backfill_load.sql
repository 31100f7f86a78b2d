-- uses: bulk_order_rows
SELECT * EXCLUDE (seq) FROM bulk_order_rows
