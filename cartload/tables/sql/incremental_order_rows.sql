-- The orders rows of every incremental run.
-- uses: paged_order_rows, changed_order_records
SELECT * FROM paged_order_rows WHERE seq IN (SELECT seq FROM changed_order_records)
