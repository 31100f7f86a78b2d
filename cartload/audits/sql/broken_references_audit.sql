-- uses: product_records, variant_records, transaction_records
WITH lines AS (SELECT unnest(line_items) AS item FROM paged_orders),
named AS (
    SELECT 'order_customer' AS link, record.customer.id AS id FROM paged_orders AS record
    UNION SELECT 'line_product', item.product_id FROM lines
    UNION SELECT 'line_variant', item.variant_id FROM lines
    UNION SELECT 'response_order', request_order_id FROM order_transactions
    UNION SELECT 'transaction_parent', parent_id FROM transaction_records
    UNION SELECT unnest(
        ['order_customer', 'line_product', 'line_variant', 'response_order', 'transaction_parent']
    ), NULL
),
delivered AS (
    SELECT 'order_customer' AS link, id FROM paged_customers
    UNION SELECT 'line_product', product_id FROM product_records
    UNION SELECT 'line_variant', variant_id FROM variant_records
    UNION SELECT 'response_order', id FROM paged_orders
    UNION SELECT 'transaction_parent', transaction_id FROM transaction_records
)
SELECT
    link,
    count(named.id) AS referenced,
    count(named.id) FILTER (WHERE delivered.id IS NULL) AS missing,
    min(named.id) FILTER (WHERE delivered.id IS NULL) AS least_missing
FROM named LEFT JOIN delivered USING (link, id)
GROUP BY link
