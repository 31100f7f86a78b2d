-- uses: accepted_raw_runs
WITH files AS (
    SELECT DISTINCT *, CASE
        WHEN feed IN ('bulk_orders', 'bulk_refunds', 'bulk_discounts', 'bulk_attributes')
            THEN regexp_extract_all(content, '[^\r\n]+')
        WHEN feed IN ('product_pages', 'order_transactions') THEN [content]
        WHEN feed = 'paged_orders' THEN (try_cast(content AS JSON)->'$.orders[*]')::VARCHAR[]
        WHEN feed = 'paged_customers' THEN (try_cast(content AS JSON)->'$.customers[*]')::VARCHAR[]
    END AS items
    FROM raw_files SEMI JOIN accepted_raw_runs USING (batch_id)
    WHERE content <> ''
)
SELECT
    feed,
    batch_id,
    row_number() OVER (PARTITION BY feed, batch_id ORDER BY file_id, place) AS position,
    CASE
        WHEN feed LIKE 'paged%' THEN try_cast(try_cast(item AS JSON)->>'id' AS BIGINT)
        WHEN feed = 'order_transactions' THEN try_cast(replace(file_name, '.json', '') AS BIGINT)
    END AS record_id,
    if(feed LIKE 'paged%', NULL, item) AS text
FROM (
    SELECT * EXCLUDE (content, items), unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM files
)
