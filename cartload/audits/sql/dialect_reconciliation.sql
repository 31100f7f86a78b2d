-- uses: bulk_order_rows, paged_order_rows
WITH accounts AS (
    SELECT DISTINCT ON (dialect, batch_id, order_id) *
    FROM (
        SELECT *, 'bulk' AS dialect FROM bulk_order_rows
        UNION ALL
        SELECT *, 'paged' FROM paged_order_rows
    )
    WHERE order_id IS NOT NULL
        AND batch_id IN (SELECT batch_id FROM bulk_orders INTERSECT SELECT batch_id FROM paged_orders)
    ORDER BY dialect, batch_id, order_id, seq DESC
),
compared AS (
    SELECT
        batch_id,
        order_id,
        CASE WHEN p.seq IS NULL THEN 'bulk_only' WHEN b.seq IS NULL THEN 'paged_only' END AS alone,
        list_filter([
            if(b.created_at IS DISTINCT FROM p.created_at, 'created_at', NULL),
            if(b.customer_id IS DISTINCT FROM p.customer_id, 'customer_id', NULL),
            if(
                lower(b.financial_status) IS DISTINCT FROM lower(p.financial_status),
                'financial_status', NULL
            ),
            if(b.total_price IS DISTINCT FROM p.total_price, 'total_price', NULL),
            if(b.total_tax IS DISTINCT FROM p.total_tax, 'total_tax', NULL),
            if(b.updated_at IS DISTINCT FROM p.updated_at, 'updated_at', NULL)
        ], lambda field: field IS NOT NULL) AS fields
    FROM (SELECT * FROM accounts WHERE dialect = 'bulk') AS b
    FULL JOIN (SELECT * FROM accounts WHERE dialect = 'paged') AS p USING (batch_id, order_id)
)
SELECT
    batch_id,
    order_id,
    coalesce(alone, if(len(fields) > 0, 'differs', 'match')) AS outcome,
    if(alone IS NULL, fields, []) AS differing_fields
FROM compared
