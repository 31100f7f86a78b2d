-- uses: orders_backfill_load, orders_incremental_load, feed_texts
WITH base AS (
    SELECT max(batch_id) AS batch_id
    FROM orders_backfill_load
    WHERE batch_id NOT IN (SELECT batch_id FROM feed_texts WHERE feed = 'bulk_orders' AND malformed)
)
SELECT * FROM orders_backfill_load WHERE batch_id = (SELECT batch_id FROM base)
UNION ALL
SELECT * FROM orders_incremental_load WHERE coalesce(batch_id > (SELECT batch_id FROM base), true)
