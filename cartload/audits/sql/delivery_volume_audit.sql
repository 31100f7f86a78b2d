-- uses: feed_texts
WITH delivered AS (
    SELECT feed, batch_id, seq FROM feed_texts
    UNION ALL SELECT 'paged_orders', batch_id, seq FROM paged_orders
    UNION ALL SELECT 'paged_customers', batch_id, seq FROM paged_customers
),
expected AS (
    SELECT batch_id, unnest([
        'paged_orders', 'paged_customers', 'product_pages', 'order_transactions', 'bulk_attributes'
    ]) AS feed
    FROM load_runs
    WHERE run_mode = 'incremental'
),
sizes AS (
    SELECT feed, batch_id, count(seq) AS rows_delivered
    FROM expected LEFT JOIN delivered USING (feed, batch_id)
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN rows_delivered = 0 THEN 'missing'
        WHEN usual_rows IS NULL THEN 'unknown'
        WHEN rows_delivered < usual_rows / 2 THEN 'low'
        WHEN rows_delivered > usual_rows * 2 THEN 'high'
        ELSE 'normal'
    END AS verdict
FROM (
    SELECT *, (
        SELECT median(rows_delivered)
        FROM (
            SELECT rows_delivered FROM sizes AS earlier
            WHERE feed = own.feed AND batch_id < own.batch_id AND rows_delivered > 0
            ORDER BY batch_id DESC LIMIT 7
        )
    ) AS usual_rows
    FROM sizes AS own
)
