-- uses: catalog_rows, complete_snapshots, feed_texts
WITH lines AS (
    SELECT doc FROM feed_texts
    WHERE feed = 'bulk_discounts' AND batch_id = (SELECT max(batch_id) FROM complete_snapshots)
),
nodes AS (
    SELECT doc->>'__parentId' AS discount_id, doc AS node FROM lines
    UNION ALL
    SELECT doc->>'id', unnest(doc->'$.discount.codes.edges[*].node')
    FROM lines
    WHERE NOT json_exists(doc, '__parentId')
),
listed AS (
    SELECT DISTINCT ON (discount_id) discount_id, status, code AS first_code
    FROM catalog_rows
    WHERE batch_id = (SELECT max(batch_id) FROM complete_snapshots)
    ORDER BY discount_id, seq DESC
)
SELECT
    discount_id,
    code,
    status,
    max(try_cast(node->>'asyncUsageCount' AS BIGINT)) AS times_used,
    code IS NOT DISTINCT FROM first_code AS in_catalog
FROM (SELECT *, node->>'code' AS code FROM nodes) JOIN listed USING (discount_id)
WHERE code <> ''
GROUP BY ALL
