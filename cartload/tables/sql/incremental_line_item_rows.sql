-- The line_items rows of every incremental run.
-- uses: changed_order_records
SELECT
    item.id::VARCHAR AS line_item_id,
    id::VARCHAR AS order_id,
    name AS order_name,
    created_at AS order_created_at,
    item.product_id::VARCHAR AS product_id,
    item.variant_id::VARCHAR AS variant_id,
    item.sku, item.title, item.variant_title, item.name, item.vendor, item.quantity,
    try_cast(item.price AS DOUBLE) AS price,
    try_cast(item.total_discount AS DOUBLE) AS total_discount,
    item.gift_card, item.taxable, item.requires_shipping, item.fulfillment_status,
    batch_id, seq, place
FROM (
    SELECT *, unnest(line_items) AS item, generate_subscripts(line_items, 1) AS place
    FROM changed_order_records
)
