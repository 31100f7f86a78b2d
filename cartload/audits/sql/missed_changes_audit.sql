-- uses: run_windows, order_records, changed_order_records
SELECT
    id AS order_id,
    updated_at,
    first_batch_id,
    (
        SELECT min(loaded.updated_at)
        FROM changed_order_records AS loaded
        WHERE loaded.id = missed.id AND loaded.updated_at > missed.updated_at
    ) AS next_loaded_at,
    EXISTS (
        SELECT * FROM run_windows
        WHERE run_mode = 'incremental' AND missed.updated_at BETWEEN cutoff AND started_at
    ) AS in_window
FROM (SELECT id, updated_at, min(batch_id) AS first_batch_id FROM order_records GROUP BY ALL) AS missed
ANTI JOIN changed_order_records USING (id, updated_at)
WHERE updated_at > (SELECT min(started_at) FROM run_windows)
