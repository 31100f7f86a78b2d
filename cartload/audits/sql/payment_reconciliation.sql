-- uses: latest_orders, latest_transactions
SELECT
    *,
    charged - refunded - expected AS balance,
    CASE sign(balance)
        WHEN 0 THEN 'settled' WHEN 1 THEN 'overpaid' WHEN -1 THEN 'underpaid' ELSE 'unknown'
    END AS verdict
FROM (
    SELECT
        id AS order_id,
        coalesce(sum(paid) FILTER (WHERE kind IN ('sale', 'capture')), 0)::DECIMAL(18, 2)
            AS charged,
        coalesce(sum(paid) FILTER (WHERE kind = 'refund'), 0)::DECIMAL(18, 2) AS refunded,
        try_cast(current_total_price AS DECIMAL(18, 2)) AS expected
    FROM latest_orders
    LEFT JOIN (
        SELECT request_order_id AS id, kind, try_cast(amount AS DECIMAL(18, 2)) AS paid
        FROM latest_transactions
        WHERE status = 'success'
    ) USING (id)
    GROUP BY ALL
)
