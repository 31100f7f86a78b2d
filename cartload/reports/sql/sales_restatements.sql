-- Adds up every month anew after every run, and then takes the differences.
-- uses: order_records
WITH runs AS (SELECT DISTINCT batch_id AS run FROM paged_orders),
known AS (
    SELECT DISTINCT ON (run, id) run, month, amount
    FROM runs JOIN (
        SELECT
            id, batch_id, updated_at, seq,
            if(test OR cancelled_at IS NOT NULL, NULL, date_trunc('month', created_at)::DATE)
                AS month,
            try_cast(current_total_price AS DECIMAL(18, 2)) AS amount
        FROM order_records
    ) ON batch_id <= run
    ORDER BY run, id, updated_at DESC NULLS LAST, seq DESC
),
totals AS (
    SELECT month, run, sum(counted)::BIGINT AS orders, sum(amount)::DECIMAL(18, 2) AS revenue
    FROM (
        SELECT month, run, 1 AS counted, amount FROM known
        UNION ALL
        SELECT unnest((SELECT list(DISTINCT month) FROM known)), run, 0, 0 FROM runs
    )
    WHERE month IS NOT NULL
    GROUP BY ALL
)
SELECT
    month,
    run AS batch_id,
    orders - lag(orders, 1, 0) OVER by_run AS orders_change,
    revenue - lag(revenue, 1, 0) OVER by_run AS revenue_change,
    orders,
    revenue
FROM totals
WINDOW by_run AS (PARTITION BY month ORDER BY run)
QUALIFY orders_change <> 0 OR revenue_change <> 0
