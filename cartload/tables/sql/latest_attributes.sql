-- Each order's last attributes.
-- uses: attribute_rows
SELECT DISTINCT ON (order_id) *
FROM attribute_rows
WHERE order_id IS NOT NULL
ORDER BY order_id, seq DESC
