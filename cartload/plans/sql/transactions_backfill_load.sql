-- uses: transaction_rows
SELECT * EXCLUDE (run_mode) FROM transaction_rows WHERE run_mode = 'backfill'
