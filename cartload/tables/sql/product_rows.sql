-- Every product record as a products row.
-- uses: product_records
SELECT
    product_id::VARCHAR AS product_id,
    product->>'title' AS title,
    product->>'handle' AS handle,
    product->>'product_type' AS product_type,
    product->>'vendor' AS vendor,
    product->>'status' AS status,
    product->>'tags' AS tags,
    timezone('UTC', try_cast(product->>'created_at' AS TIMESTAMPTZ)) AS created_at,
    updated_at,
    timezone('UTC', try_cast(product->>'published_at' AS TIMESTAMPTZ)) AS published_at,
    product->>'body_html' AS body_html,
    batch_id, seq, place
FROM product_records
