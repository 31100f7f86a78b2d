-- Each sale once per distinct normalised discount code on it.
-- uses: sales
SELECT *
FROM sales
JOIN (
    SELECT DISTINCT order_id, upper(trim(applied.code, ' ')) AS code
    FROM (SELECT order_id, unnest(discount_applications) AS applied FROM sales)
) USING (order_id)
WHERE code <> ''
