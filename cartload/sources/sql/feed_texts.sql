-- Every text of the text feeds; `doc` is its JSON if it is exactly one object.
SELECT *, doc IS NULL AND coalesce(text, '') <> '' AS malformed
FROM (
    SELECT *, CASE WHEN regexp_matches(text, '^\s*\{') THEN try_cast(text AS JSON) END AS doc
    FROM (
        SELECT 'bulk_orders' AS feed, seq, batch_id, NULL AS request_order_id, line AS text
        FROM bulk_orders
        UNION ALL SELECT 'bulk_refunds', seq, batch_id, NULL, line FROM bulk_refunds
        UNION ALL SELECT 'bulk_discounts', seq, batch_id, NULL, line FROM bulk_discounts
        UNION ALL SELECT 'bulk_attributes', seq, batch_id, NULL, line FROM bulk_attributes
        UNION ALL SELECT 'product_pages', seq, batch_id, NULL, body FROM product_pages
        UNION ALL SELECT 'order_transactions', seq, batch_id, request_order_id, body
        FROM order_transactions
    )
)
