-- uses: load_totals_by_mode
SELECT * EXCLUDE (run_mode) FROM load_totals_by_mode WHERE run_mode = 'backfill'
