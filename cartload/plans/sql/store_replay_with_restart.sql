-- uses: load_outcomes, built_row_ids
WITH surviving AS (
    SELECT table_name, feed, batch_id
    FROM load_outcomes
    WHERE status = 'written'
    QUALIFY coalesce(
        batch_id >= max(batch_id) FILTER (WHERE replaces) OVER (PARTITION BY table_name), true
    )
)
SELECT
    table_name,
    count(batch_id) AS rows_total,
    count(DISTINCT id) AS distinct_ids,
    count(DISTINCT batch_id) AS batches,
    max(batch_id) AS last_batch_id
FROM (
    SELECT unnest([
        'orders', 'line_items', 'discounts', 'refunds', 'customers', 'products', 'variants',
        'transactions', 'discount_catalog', 'order_attributes'
    ]) AS table_name
)
LEFT JOIN (SELECT * FROM built_row_ids JOIN surviving USING (table_name, feed, batch_id))
    USING (table_name)
GROUP BY table_name
