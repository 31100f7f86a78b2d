-- uses: incremental_discount_rows
SELECT * EXCLUDE (seq, place) FROM incremental_discount_rows
