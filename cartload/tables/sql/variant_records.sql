-- Every variant of every product record.
-- uses: product_records
SELECT *, try_cast(variant->>'id' AS BIGINT) AS variant_id
FROM (
    SELECT
        * EXCLUDE (product, listed),
        unnest(listed) AS variant,
        generate_subscripts(listed, 1) AS variant_place
    FROM (SELECT *, product->'$.variants[*]' AS listed FROM product_records)
)
