-- Every product on a well-formed page.
-- uses: feed_texts
SELECT
    *,
    try_cast(product->>'id' AS BIGINT) AS product_id,
    timezone('UTC', try_cast(product->>'updated_at' AS TIMESTAMPTZ)) AS updated_at
FROM (
    SELECT seq, batch_id, unnest(listed) AS product, generate_subscripts(listed, 1) AS place
    FROM (SELECT *, doc->'$.products[*]' AS listed FROM feed_texts WHERE feed = 'product_pages')
)
