-- uses: bulk_discount_rows
SELECT * EXCLUDE (seq) FROM bulk_discount_rows
