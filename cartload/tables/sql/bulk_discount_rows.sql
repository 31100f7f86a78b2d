-- The discounts rows of every bulk export.
-- uses: bulk_order_children
SELECT
    order_id,
    order_name,
    order_created_at,
    doc->>'__typename' AS discount_type,
    doc->>'code' AS code,
    doc->>'title' AS title,
    try_cast(coalesce(nullif(doc->>'$.value.amount', ''), doc->>'$.value.percentage') AS DOUBLE)
        AS value,
    if(json_exists(doc, '$.value.percentage'), 'percentage', 'fixed_amount') AS value_type,
    doc->>'allocationMethod' AS allocation_method,
    doc->>'targetType' AS target_type,
    doc->>'targetSelection' AS target_selection,
    batch_id,
    seq
FROM bulk_order_children
WHERE kind = 'discount'
