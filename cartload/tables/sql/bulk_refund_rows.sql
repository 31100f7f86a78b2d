-- The refunds rows of every bulk export.
-- uses: feed_texts
WITH lines AS (
    SELECT seq, batch_id, doc, doc->>'id' AS id, doc->>'__parentId' AS parent_id
    FROM feed_texts
    WHERE feed = 'bulk_refunds' AND doc IS NOT NULL
),
last_orders AS (
    SELECT DISTINCT ON (batch_id, id) batch_id, id AS parent_id, doc->>'name' AS order_name
    FROM lines
    WHERE lines.parent_id IS NULL
    ORDER BY batch_id, id, seq DESC
),
last_refunds AS (
    SELECT DISTINCT ON (batch_id, id) *
    FROM lines JOIN last_orders USING (batch_id, parent_id)
    ORDER BY batch_id, id, seq DESC
)
SELECT
    string_split(nullif(refund.id, ''), '/')[-1] AS refund_id,
    string_split(nullif(refund.parent_id, ''), '/')[-1] AS order_id,
    refund.order_name,
    timezone('UTC', try_cast(refund.doc->>'createdAt' AS TIMESTAMPTZ)) AS created_at,
    refund.doc->>'note' AS note,
    string_split(nullif(line.id, ''), '/')[-1] AS refund_line_item_id,
    string_split(nullif(line.doc->>'$.lineItem.id', ''), '/')[-1] AS line_item_id,
    NULL::VARCHAR AS product_id,
    NULL::VARCHAR AS variant_id,
    NULL::VARCHAR AS sku,
    try_cast(line.doc->>'quantity' AS BIGINT) AS quantity,
    line.doc->>'restockType' AS restock_type,
    try_cast(line.doc->>'$.subtotalSet.shopMoney.amount' AS DOUBLE) AS subtotal,
    try_cast(line.doc->>'$.totalTaxSet.shopMoney.amount' AS DOUBLE) AS total_tax,
    line.batch_id,
    line.seq
FROM lines AS line
JOIN last_refunds AS refund ON refund.batch_id = line.batch_id AND refund.id = line.parent_id
