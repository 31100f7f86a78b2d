-- uses: refunds_backfill_load, bulk_line_item_rows
SELECT
    refund.* REPLACE (item.product_id AS product_id, item.variant_id AS variant_id, item.sku AS sku),
    item.seq IS NOT NULL AS matched
FROM refunds_backfill_load AS refund
LEFT JOIN (
    SELECT DISTINCT ON (batch_id, order_id, line_item_id) *
    FROM bulk_line_item_rows
    ORDER BY batch_id, order_id, line_item_id, seq DESC
) AS item USING (batch_id, order_id, line_item_id)
