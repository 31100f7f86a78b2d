-- uses: incremental_order_rows
SELECT * EXCLUDE (seq) FROM incremental_order_rows
