-- uses: variant_rows, run_windows
SELECT variant_rows.* EXCLUDE (seq, place, variant_place, product_updated_at)
FROM variant_rows JOIN run_windows USING (batch_id)
WHERE run_mode = 'backfill' OR product_updated_at >= cutoff
