-- uses: changed_order_records, run_windows
SELECT
    updated_at::DATE AS day,
    count(*) AS versions,
    count(*) FILTER (WHERE waited > 26 * 3600) AS overdue,
    avg(waited) AS mean_seconds,
    max(waited) AS max_seconds
FROM (
    SELECT
        updated_at,
        greatest((epoch_us(min(started_at)) - epoch_us(updated_at)) // 1000000, 0) AS waited
    FROM changed_order_records JOIN run_windows USING (batch_id)
    GROUP BY id, updated_at
)
GROUP BY day
