-- The line_items rows of every bulk export.
-- uses: bulk_order_children
SELECT
    string_split(nullif(id, ''), '/')[-1] AS line_item_id,
    order_id,
    order_name,
    order_created_at,
    string_split(nullif(doc->>'$.product.id', ''), '/')[-1] AS product_id,
    string_split(nullif(doc->>'$.variant.id', ''), '/')[-1] AS variant_id,
    doc->>'$.variant.sku' AS sku,
    doc->>'title' AS title,
    doc->>'variantTitle' AS variant_title,
    doc->>'name' AS name,
    doc->>'vendor' AS vendor,
    try_cast(doc->>'quantity' AS BIGINT) AS quantity,
    try_cast(doc->>'$.originalUnitPriceSet.shopMoney.amount' AS DOUBLE) AS price,
    try_cast(doc->>'$.totalDiscountSet.shopMoney.amount' AS DOUBLE) AS total_discount,
    try_cast(doc->>'isGiftCard' AS BOOLEAN) AS gift_card,
    try_cast(doc->>'taxable' AS BOOLEAN) AS taxable,
    try_cast(doc->>'requiresShipping' AS BOOLEAN) AS requires_shipping,
    NULL::VARCHAR AS fulfillment_status,
    batch_id,
    seq
FROM bulk_order_children
WHERE kind = 'line_item'
