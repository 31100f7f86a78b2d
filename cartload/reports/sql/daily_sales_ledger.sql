-- uses: sales
WITH entries AS (
    SELECT created_at, 1 AS orders, try_cast(subtotal_price AS DECIMAL(18, 2)) AS sold, 0 AS returned
    FROM sales
    UNION ALL
    SELECT
        timezone('UTC', try_cast(refund.created_at AS TIMESTAMPTZ)), 0, 0,
        list_sum([try_cast(line.subtotal AS DECIMAL(18, 2)) FOR line IN refund.refund_line_items])
    FROM (SELECT unnest(refunds) AS refund FROM sales)
),
days AS (
    SELECT
        created_at::DATE AS day,
        sum(orders)::BIGINT AS orders,
        coalesce(sum(sold), 0)::DECIMAL(18, 2) AS sold,
        coalesce(sum(returned), 0)::DECIMAL(18, 2) AS returned
    FROM entries
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    sold - returned AS net,
    sum(net) OVER (ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)::DECIMAL(18, 2) AS net_7d,
    sum(net) OVER (ORDER BY day)::DECIMAL(18, 2) AS net_to_date
FROM days
