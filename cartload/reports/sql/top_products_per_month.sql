-- uses: sold_lines, latest_products
SELECT
    month,
    row_number() OVER (PARTITION BY month ORDER BY net_sales DESC, product_id)::INTEGER AS position,
    product_id,
    product->>'title' AS title,
    units,
    net_sales
FROM (
    SELECT
        date_trunc('month', created_at)::DATE AS month,
        product_id,
        sum(quantity)::BIGINT AS units,
        sum(quantity * price - coalesce(discount, 0))::DECIMAL(18, 2) AS net_sales
    FROM sold_lines
    WHERE created_at IS NOT NULL AND product_id IS NOT NULL AND quantity * price IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN latest_products USING (product_id)
QUALIFY position <= 10
