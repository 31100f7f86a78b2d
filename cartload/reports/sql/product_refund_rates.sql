-- uses: sales, sold_lines
WITH returns AS (
    SELECT
        order_id,
        coalesce(nullif(line.line_item.id, 0), line.line_item_id) AS line_id,
        sum(line.quantity) AS units,
        sum(try_cast(line.subtotal AS DECIMAL(18, 2))) AS amount,
        1 AS turn
    FROM (
        SELECT order_id, unnest(refund.refund_line_items) AS line
        FROM (SELECT order_id, unnest(refunds) AS refund FROM sales)
    )
    GROUP BY ALL
)
SELECT
    product_id,
    coalesce(sum(quantity), 0)::BIGINT AS units_sold,
    coalesce(sum(units), 0)::BIGINT AS units_refunded,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS refunded_amount,
    units_refunded / nullif(units_sold, 0) AS refund_rate
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, line_id ORDER BY place) AS turn
    FROM sold_lines
)
LEFT JOIN returns USING (order_id, line_id, turn)
WHERE product_id IS NOT NULL
GROUP BY product_id
