-- The line items of all sales, with amounts in cents.
-- uses: sales
SELECT
    order_id, customer_id, created_at, place,
    item.id AS line_id, item.product_id, item.variant_id, item.sku, item.quantity,
    try_cast(item.price AS DECIMAL(18, 2)) AS price,
    try_cast(item.total_discount AS DECIMAL(18, 2)) AS discount
FROM (SELECT *, unnest(line_items) AS item, generate_subscripts(line_items, 1) AS place FROM sales)
