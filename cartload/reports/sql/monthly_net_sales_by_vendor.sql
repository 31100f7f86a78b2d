-- uses: orders_current_merge, line_items_current_merge
SELECT
    date_trunc('month', created_at)::DATE AS month,
    vendor,
    count(DISTINCT order_id) AS orders,
    sum(quantity)::BIGINT AS units,
    sum(gross)::DECIMAL(18, 2) AS gross_sales,
    sum(gross - coalesce(total_discount::VARCHAR::DECIMAL(18, 2), 0))::DECIMAL(18, 2) AS net_sales
FROM orders_current_merge
JOIN (SELECT *, quantity * price::VARCHAR::DECIMAL(18, 2) AS gross FROM line_items_current_merge)
    USING (order_id)
WHERE test IS NOT TRUE AND cancelled_at IS NULL AND gross IS NOT NULL
GROUP BY ALL
