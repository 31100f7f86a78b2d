-- uses: latest_orders, latest_transactions
WITH listed AS (
    SELECT
        id,
        count(*) AS refunds,
        count(*) FILTER (WHERE coalesce(len(refund.refund_line_items), 0) = 0) AS without_lines,
        sum(list_sum([
            coalesce(try_cast(line.subtotal AS DECIMAL(18, 2)), 0)
            + coalesce(try_cast(line.total_tax AS DECIMAL(18, 2)), 0)
            FOR line IN refund.refund_line_items
        ])) AS line_total
    FROM (SELECT id, unnest(refunds) AS refund FROM latest_orders)
    GROUP BY id
),
paid AS (
    SELECT request_order_id AS id, sum(try_cast(amount AS DECIMAL(18, 2))) AS paid_total
    FROM latest_transactions
    WHERE status = 'success' AND kind = 'refund'
        AND request_order_id IN (SELECT id FROM paged_orders)
    GROUP BY ALL
    HAVING paid_total <> 0
)
SELECT
    id AS order_id,
    coalesce(refunds, 0)::INTEGER AS refunds,
    coalesce(without_lines, 0)::INTEGER AS refunds_without_lines,
    coalesce(line_total, 0)::DECIMAL(18, 2) AS itemised,
    coalesce(paid_total, 0)::DECIMAL(18, 2) AS paid_back,
    paid_back - itemised AS unexplained
FROM listed FULL JOIN paid USING (id)
