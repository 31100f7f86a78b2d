-- uses: run_windows, order_records, changed_order_records
SELECT
    batch_id,
    strftime(runs.cutoff, '%Y-%m-%dT%H:%M:%SZ') AS cutoff,
    count(id) FILTER (WHERE updated_at IS NULL) AS undated,
    count(id) FILTER (WHERE updated_at < runs.cutoff) AS too_old,
    count(id) FILTER (WHERE updated_at >= runs.cutoff) AS kept,
    count(id) FILTER (WHERE updated_at >= runs.cutoff AND first_kept_in < batch_id) AS seen_before,
    any_value(if(gap < 0, 0, gap)) AS uncovered_seconds
FROM (
    SELECT *, date_diff('second', lag(started_at) OVER (ORDER BY batch_id), cutoff) AS gap
    FROM run_windows
) AS runs
LEFT JOIN order_records USING (batch_id)
LEFT JOIN (
    SELECT id, updated_at, min(batch_id) AS first_kept_in FROM changed_order_records GROUP BY ALL
) USING (id, updated_at)
WHERE run_mode = 'incremental'
GROUP BY batch_id, runs.cutoff
