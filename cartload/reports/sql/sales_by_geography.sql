-- uses: sales
SELECT
    CASE grouping(country_code, province_code, city)
        WHEN 0 THEN 'city' WHEN 1 THEN 'province' WHEN 3 THEN 'country' ELSE 'total'
    END AS level,
    country_code, province_code, city,
    count(*) AS orders,
    count(DISTINCT customer_id) AS customers,
    coalesce(sum(total), 0)::DECIMAL(18, 2) AS revenue
FROM (SELECT shipping_address.*, customer_id, total FROM sales)
GROUP BY ROLLUP (country_code, province_code, city)
HAVING count(*) > 0
