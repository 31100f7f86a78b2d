-- The order records inside the window of their incremental run.
-- uses: order_records, run_windows
SELECT order_records.*
FROM order_records JOIN run_windows USING (batch_id)
WHERE run_mode = 'incremental' AND updated_at >= cutoff
