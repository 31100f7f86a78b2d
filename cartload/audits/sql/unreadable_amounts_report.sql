WITH lines AS (SELECT id, batch_id, unnest(line_items) AS item FROM paged_orders),
amounts AS (
    SELECT id, batch_id, field, raw_text
    FROM paged_orders UNPIVOT (raw_text FOR field IN (
        total_price, subtotal_price, total_discounts, total_tax,
        current_total_price, current_subtotal_price, current_total_discounts, current_total_tax
    ))
    UNION ALL SELECT id, batch_id, 'line_items.price', item.price FROM lines
    UNION ALL SELECT id, batch_id, 'line_items.total_discount', item.total_discount FROM lines
)
SELECT
    field,
    raw_text,
    count(*) AS occurrences,
    count(DISTINCT id) AS orders,
    min(batch_id) AS first_batch_id
FROM amounts
WHERE trim(raw_text, ' ') NOT SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'
GROUP BY ALL
