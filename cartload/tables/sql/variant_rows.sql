-- Every variant record as a variants row.
-- uses: variant_records
SELECT
    variant_id::VARCHAR AS variant_id,
    product_id::VARCHAR AS product_id,
    variant->>'title' AS title,
    variant->>'option1' AS option1,
    variant->>'option2' AS option2,
    variant->>'option3' AS option3,
    variant->>'sku' AS sku,
    try_cast(variant->>'price' AS DOUBLE) AS price,
    try_cast(variant->>'compare_at_price' AS DOUBLE) AS compare_at_price,
    try_cast(variant->>'weight' AS DOUBLE) AS weight,
    variant->>'weight_unit' AS weight_unit,
    try_cast(variant->>'inventory_quantity' AS BIGINT) AS inventory_quantity,
    variant->>'inventory_management' AS inventory_management,
    variant->>'inventory_policy' AS inventory_policy,
    variant->>'fulfillment_service' AS fulfillment_service,
    try_cast(variant->>'taxable' AS BOOLEAN) AS taxable,
    variant->>'barcode' AS barcode,
    try_cast(variant->>'requires_shipping' AS BOOLEAN) AS requires_shipping,
    timezone('UTC', try_cast(variant->>'created_at' AS TIMESTAMPTZ)) AS created_at,
    timezone('UTC', try_cast(variant->>'updated_at' AS TIMESTAMPTZ)) AS updated_at,
    batch_id, seq, place, variant_place,
    variant_records.updated_at AS product_updated_at
FROM variant_records
