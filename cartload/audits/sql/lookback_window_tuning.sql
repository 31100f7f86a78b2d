-- uses: order_records, run_windows
WITH versions AS (
    SELECT DISTINCT id, updated_at, unnest([12, 24, 36, 48, 72, 96, 168, 336]) AS lookback_hours
    FROM order_records
    WHERE updated_at > (SELECT min(started_at) FROM run_windows)
)
SELECT
    lookback_hours,
    count(batch_id) AS rows_loaded,
    count(DISTINCT (id, updated_at)) FILTER (WHERE batch_id IS NOT NULL) AS versions_loaded,
    count(*) FILTER (WHERE batch_id IS NULL) AS versions_lost
FROM versions
LEFT JOIN (SELECT * FROM run_windows WHERE run_mode = 'incremental')
    ON updated_at BETWEEN date_trunc('second', started_at - to_hours(lookback_hours)) AND started_at
GROUP BY lookback_hours
