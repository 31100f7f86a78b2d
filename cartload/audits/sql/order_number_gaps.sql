-- uses: bulk_order_rows
SELECT
    order_number + 1 AS gap_start,
    lead(order_number) OVER (ORDER BY order_number) - 1 AS gap_end,
    gap_end - gap_start + 1 AS missing
FROM (SELECT order_number FROM paged_orders UNION SELECT order_number FROM bulk_order_rows)
QUALIFY missing > 0
