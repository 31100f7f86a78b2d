-- The discounts rows of every incremental run.
-- uses: changed_order_records
SELECT
    id::VARCHAR AS order_id,
    name AS order_name,
    created_at AS order_created_at,
    applied.type AS discount_type,
    applied.code, applied.title,
    try_cast(applied.value AS DOUBLE) AS value,
    applied.value_type, applied.allocation_method, applied.target_type, applied.target_selection,
    batch_id, seq, place
FROM (
    SELECT
        *,
        unnest(discount_applications) AS applied,
        generate_subscripts(discount_applications, 1) AS place
    FROM changed_order_records
)
