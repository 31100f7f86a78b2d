-- uses: feed_texts, raw_run_ingest, accepted_raw_runs
WITH texts AS (
    SELECT feed, batch_id, doc, malformed FROM feed_texts
    UNION ALL
    SELECT
        feed,
        batch_id,
        CASE WHEN regexp_matches(text, '^\s*\{') THEN try_cast(text AS JSON) END AS doc,
        doc IS NULL AND text IS NOT NULL
    FROM raw_run_ingest
),
ids AS (
    SELECT * FROM (
        SELECT 'order' AS entity, 'paged_orders' AS feed, batch_id, id::VARCHAR AS record_id
        FROM paged_orders
        UNION ALL
        SELECT 'customer', 'paged_customers', batch_id, id::VARCHAR FROM paged_customers
        UNION ALL
        SELECT feed[7:-2], feed, batch_id, record_id::VARCHAR
        FROM raw_run_ingest WHERE feed LIKE 'paged%'
        UNION ALL
        SELECT 'order', feed, batch_id, string_split(doc->>'id', '/')[-1]
        FROM texts WHERE feed = 'bulk_orders' AND (doc->>'__parentId') IS NULL
        UNION ALL
        SELECT 'product', feed, batch_id, unnest(doc->>'$.products[*].id')
        FROM texts WHERE feed = 'product_pages'
        UNION ALL
        SELECT 'variant', feed, batch_id, unnest(doc->>'$.products[*].variants[*].id')
        FROM texts WHERE feed = 'product_pages'
    )
    WHERE record_id <> ''
),
snapshots AS (
    SELECT entity, max(batch_id) AS snapshot_batch_id
    FROM ids
    JOIN (FROM load_runs UNION ALL FROM accepted_raw_runs) USING (batch_id)
    ANTI JOIN (FROM texts WHERE malformed) USING (feed, batch_id)
    WHERE run_mode = 'backfill' AND feed <> 'paged_orders'
    GROUP BY entity
)
SELECT
    entity,
    record_id,
    min(batch_id) AS first_batch_id,
    max(batch_id) AS last_batch_id,
    snapshot_batch_id
FROM ids JOIN snapshots USING (entity)
GROUP BY ALL
HAVING last_batch_id < snapshot_batch_id
