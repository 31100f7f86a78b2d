-- uses: incremental_order_rows
SELECT
    date_trunc('month', created_at)::DATE AS order_month,
    count(*) AS rows_before,
    count(*) FILTER (WHERE kept) AS rows_after,
    count(DISTINCT order_id) FILTER (WHERE kept) AS orders
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, updated_at ORDER BY seq DESC) = 1 AS kept
    FROM incremental_order_rows
)
GROUP BY ALL
