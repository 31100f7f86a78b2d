-- The refunds rows of every incremental run.
-- uses: changed_order_records
SELECT
    refund.id::VARCHAR AS refund_id,
    id::VARCHAR AS order_id,
    name AS order_name,
    timezone('UTC', try_cast(refund.created_at AS TIMESTAMPTZ)) AS created_at,
    refund.note,
    line.id::VARCHAR AS refund_line_item_id,
    coalesce(nullif(line.line_item.id, 0), line.line_item_id)::VARCHAR AS line_item_id,
    line.line_item.product_id::VARCHAR AS product_id,
    line.line_item.variant_id::VARCHAR AS variant_id,
    line.line_item.sku, line.quantity, line.restock_type,
    try_cast(line.subtotal AS DOUBLE) AS subtotal,
    try_cast(line.total_tax AS DOUBLE) AS total_tax,
    batch_id, seq, refund_place, place
FROM (
    SELECT
        *,
        unnest(refund.refund_line_items) AS line,
        generate_subscripts(refund.refund_line_items, 1) AS place
    FROM (
        SELECT
            id, name, batch_id, seq,
            unnest(refunds) AS refund,
            generate_subscripts(refunds, 1) AS refund_place
        FROM changed_order_records
    )
)
