-- uses: code_uses, catalog_by_code
SELECT
    code, discount_id, status,
    count(order_id) AS orders,
    count(DISTINCT customer_id) AS customers,
    coalesce(sum(total), 0)::DECIMAL(18, 2) AS revenue,
    coalesce(sum(try_cast(total_discounts AS DECIMAL(18, 2))), 0)::DECIMAL(18, 2) AS discounts_given
FROM code_uses FULL JOIN catalog_by_code USING (code)
GROUP BY ALL
