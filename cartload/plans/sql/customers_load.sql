-- uses: customer_rows, run_windows
SELECT customer_rows.* EXCLUDE (seq)
FROM customer_rows JOIN run_windows USING (batch_id)
WHERE run_mode = 'backfill' OR updated_at >= cutoff
