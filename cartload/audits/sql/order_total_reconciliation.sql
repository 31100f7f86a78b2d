-- uses: latest_orders
WITH nets AS (
    SELECT
        order_id,
        item.quantity * try_cast(item.price AS DECIMAL(18, 2))
            - coalesce(try_cast(item.total_discount AS DECIMAL(18, 2)), 0) AS net
    FROM (SELECT order_id, unnest(line_items) AS item FROM latest_orders)
),
sums AS (
    SELECT order_id, sum(net) AS known_net, bool_or(net IS NULL) AS lacking FROM nets GROUP BY ALL
)
SELECT
    order_id,
    if(lacking, NULL, coalesce(known_net, 0))::DECIMAL(18, 2) AS lines_net,
    try_cast(subtotal_price AS DECIMAL(18, 2)) - lines_net AS subtotal_gap,
    try_cast(total_price AS DECIMAL(18, 2))
        - try_cast(subtotal_price AS DECIMAL(18, 2))
        - try_cast(total_tax AS DECIMAL(18, 2))
        - try_cast(total_shipping_price_set.shop_money.amount AS DECIMAL(18, 2)) AS total_gap,
    CASE
        WHEN subtotal_gap <> 0 OR total_gap <> 0 THEN 'mismatch'
        WHEN subtotal_gap IS NULL OR total_gap IS NULL THEN 'incomplete'
        ELSE 'balanced'
    END AS verdict
FROM latest_orders LEFT JOIN sums USING (order_id)
