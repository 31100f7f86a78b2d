-- Each run with the cutoff of its two-day window.
SELECT
    batch_id,
    run_mode,
    timezone('UTC', as_of) AS started_at,
    date_trunc('second', started_at - INTERVAL 48 HOURS) AS cutoff
FROM load_runs
