-- uses: sales, latest_customers
SELECT
    customer_id, email, email_marketing_state,
    count(order_id) AS orders,
    min(created_at) AS first_order_at,
    max(created_at) AS last_order_at,
    coalesce(sum(total), 0)::DECIMAL(18, 2) AS gross_spend,
    coalesce(sum(try_cast(current_total_price AS DECIMAL(18, 2))), 0)::DECIMAL(18, 2) AS net_spend
FROM (SELECT customer_id::BIGINT AS customer_id, email, email_marketing_state FROM latest_customers)
FULL JOIN (SELECT * FROM sales WHERE customer_id IS NOT NULL) USING (customer_id)
GROUP BY ALL
