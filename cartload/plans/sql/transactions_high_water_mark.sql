-- uses: transaction_rows, feed_texts
WITH loads AS (
    SELECT batch_id AS loaded_in, run_mode, count(*) AS added, max(created_at) AS newest
    FROM transaction_rows
    WHERE batch_id NOT IN (
        SELECT batch_id FROM feed_texts WHERE feed = 'order_transactions' AND malformed
    )
    GROUP BY ALL
),
runs AS (
    SELECT batch_id, max(loaded_in) AS replaced_in
    FROM load_runs LEFT JOIN loads ON loads.run_mode = 'backfill' AND loaded_in <= batch_id
    GROUP BY ALL
)
SELECT
    batch_id,
    coalesce(sum(added), 0)::BIGINT AS rows_total,
    strftime(max(newest), '%Y-%m-%dT%H:%M:%SZ') AS latest
FROM runs LEFT JOIN loads ON loaded_in BETWEEN coalesce(replaced_in, loaded_in) AND batch_id
GROUP BY ALL
