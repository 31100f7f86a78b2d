-- uses: feed_texts
SELECT
    feed,
    batch_id,
    count(*) AS texts,
    count(*) FILTER (WHERE coalesce(text, '') = '') AS empty_texts,
    count(*) FILTER (WHERE malformed) AS malformed_texts,
    coalesce(sum(
        CASE feed
            WHEN 'product_pages' THEN json_array_length(doc, '$.products')
            WHEN 'order_transactions' THEN json_array_length(doc, '$.transactions')
            ELSE (doc IS NOT NULL)::INTEGER
        END
    ), 0)::BIGINT AS records,
    malformed_texts = 0 AS accepted
FROM feed_texts
GROUP BY feed, batch_id
