-- uses: customer_sales
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY last_order_at) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT
        customer_id,
        max(created_at) AS last_order_at,
        count(*) AS orders,
        coalesce(sum(try_cast(current_total_price AS DECIMAL(18, 2))), 0)::DECIMAL(18, 2) AS spend
    FROM customer_sales
    GROUP BY ALL
)
