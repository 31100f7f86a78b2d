-- uses: product_rows, run_windows
SELECT product_rows.* EXCLUDE (seq, place)
FROM product_rows JOIN run_windows USING (batch_id)
WHERE run_mode = 'backfill' OR updated_at >= cutoff
