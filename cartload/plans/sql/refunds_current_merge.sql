-- uses: bulk_order_rows, incremental_order_rows, feed_texts
-- uses: bulk_refund_rows, incremental_refund_rows
WITH listed AS (
    SELECT batch_id, string_split(nullif(doc->>'id', ''), '/')[-1] AS order_id
    FROM feed_texts
    WHERE feed = 'bulk_refunds'
    QUALIFY (doc->>'__parentId') IS NULL AND NOT bool_or(malformed) OVER (PARTITION BY batch_id)
),
current_order_versions AS (
    SELECT DISTINCT ON (order_id) order_id, batch_id, seq, is_paged
    FROM (
        SELECT *, false AS is_paged FROM bulk_order_rows SEMI JOIN listed USING (batch_id, order_id)
        UNION ALL
        SELECT *, true FROM incremental_order_rows
    )
    WHERE order_id IS NOT NULL
    ORDER BY order_id, updated_at DESC NULLS LAST, batch_id DESC, is_paged DESC, seq DESC
)
SELECT * EXCLUDE (seq, refund_place, place)
FROM (
    SELECT * FROM incremental_refund_rows
    WHERE seq IN (SELECT seq FROM current_order_versions WHERE is_paged)
    UNION ALL
    SELECT *, 0, seq FROM bulk_refund_rows
    SEMI JOIN (SELECT * FROM current_order_versions WHERE NOT is_paged) USING (order_id, batch_id)
)
QUALIFY row_number() OVER (
    PARTITION BY
        order_id, refund_id, refund_line_item_id,
        if(refund_line_item_id IS NULL, [refund_place, place], NULL)
    ORDER BY refund_place DESC, place DESC
) = 1
