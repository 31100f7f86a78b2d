-- uses: feed_texts
WITH records AS (
    SELECT feed, batch_id, unnest(
        CASE feed
            WHEN 'product_pages' THEN doc->'$.products[*]'
            WHEN 'order_transactions' THEN doc->'$.transactions[*]'
            ELSE [doc]
        END
    ) AS record
    FROM feed_texts
)
SELECT
    feed,
    field,
    count(*) AS records,
    count(*) FILTER (WHERE held = 'NULL') AS null_values,
    min(batch_id) AS first_batch_id,
    max(batch_id) AS last_batch_id
FROM (
    SELECT feed, batch_id, unnest(json_keys(record)) AS field, unnest(json_type(record, '$.*')) AS held
    FROM records
    WHERE json_type(record) = 'OBJECT'
)
GROUP BY ALL
