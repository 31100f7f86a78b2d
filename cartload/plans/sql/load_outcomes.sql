-- What each run does to each table.
-- uses: built_row_ids, feed_texts
WITH stages (stage, feed, only_in, tables) AS (
    VALUES
        (1, 'bulk_orders', 'backfill', ['orders', 'line_items', 'discounts']),
        (2, 'bulk_refunds', 'backfill', ['refunds']),
        (3, 'paged_orders', 'incremental', ['orders', 'line_items', 'discounts', 'refunds']),
        (4, 'paged_customers', NULL, ['customers']),
        (5, 'product_pages', NULL, ['products', 'variants']),
        (6, 'order_transactions', NULL, ['transactions']),
        (7, 'bulk_discounts', NULL, ['discount_catalog']),
        (8, 'bulk_attributes', NULL, ['order_attributes'])
),
attempts AS (
    SELECT
        *,
        min(stage) FILTER (WHERE malformed) OVER (PARTITION BY batch_id) AS failed_stage,
        unnest(tables) AS table_name
    FROM load_runs
    JOIN stages ON coalesce(only_in, run_mode) = run_mode
    LEFT JOIN (SELECT DISTINCT feed, batch_id, malformed FROM feed_texts WHERE malformed)
        USING (feed, batch_id)
)
SELECT
    batch_id, run_mode, table_name, feed,
    CASE
        WHEN stage = failed_stage THEN 'failed'
        WHEN stage > failed_stage THEN 'not_reached'
        WHEN built IS NULL THEN 'empty'
        ELSE 'written'
    END AS status,
    if(status = 'written', built, 0) AS rows_written,
    status = 'written' AND (
        table_name = 'discount_catalog'
        OR run_mode = 'backfill'
        AND table_name NOT IN ('customers', 'products', 'variants', 'order_attributes')
    ) AS replaces
FROM attempts
LEFT JOIN (SELECT table_name, feed, batch_id, count(*) AS built FROM built_row_ids GROUP BY ALL)
    USING (table_name, feed, batch_id)
