-- uses: attribute_rows, run_windows
SELECT attribute_rows.* EXCLUDE (seq, updated_at)
FROM attribute_rows JOIN run_windows USING (batch_id)
WHERE updated_at IS NULL OR updated_at >= cutoff
