-- uses: basket_items
WITH twos AS (
    SELECT a.order_id, [a.product_id, b.product_id] AS product_ids
    FROM basket_items AS a
    JOIN basket_items AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
    QUALIFY count(*) OVER (PARTITION BY a.product_id, b.product_id) >= 5
),
threes AS (
    SELECT order_id, list_append(twos.product_ids, product_id) AS product_ids
    FROM twos JOIN basket_items USING (order_id)
    WHERE product_id > twos.product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY twos.product_ids, product_id) >= 5
),
fours AS (
    SELECT order_id, list_append(threes.product_ids, product_id) AS product_ids
    FROM threes JOIN basket_items USING (order_id)
    WHERE product_id > threes.product_ids[-1]
)
SELECT product_ids, len(product_ids)::INTEGER AS bundle_size, count(*) AS orders
FROM (SELECT * FROM twos UNION ALL SELECT * FROM threes UNION ALL SELECT * FROM fours)
GROUP BY product_ids
HAVING count(*) >= 5
