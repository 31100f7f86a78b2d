-- uses: orders_current_merge, line_items_current_merge, refunds_current_merge
WITH lines AS (
    SELECT
        order_id, line_item_id, created_at::DATE AS order_date, customer_id, product_id, quantity,
        (
            coalesce(quantity * price::VARCHAR::DECIMAL(18, 2), 0)
            - coalesce(total_discount::VARCHAR::DECIMAL(18, 2), 0)
        )::DECIMAL(18, 2) AS net,
        unnest(['shipping', 'tax']) AS charge,
        unnest([total_shipping_price, total_tax])::VARCHAR::DECIMAL(18, 2) AS amount
    FROM orders_current_merge JOIN line_items_current_merge USING (order_id)
    WHERE test IS NOT TRUE AND cancelled_at IS NULL
),
weighted AS (
    SELECT
        *,
        (abs(coalesce(amount, 0)) * 100)::HUGEINT AS cents,
        if(max(net) OVER (PARTITION BY order_id) > 0, greatest(net, 0) * 100, 1)::HUGEINT AS weight
    FROM lines
),
divided AS (
    SELECT
        *,
        cents * weight // sum(weight) OVER whole AS rounded_down,
        cents * weight % sum(weight) OVER whole AS remainder
    FROM weighted
    WINDOW whole AS (PARTITION BY order_id, charge)
),
shares AS (
    SELECT *, if(amount < 0, -0.01, 0.01) * (rounded_down + (
        row_number() OVER (whole ORDER BY remainder DESC, line_item_id)
        <= cents - sum(rounded_down) OVER whole
    )::INTEGER)::BIGINT AS share
    FROM divided
    WINDOW whole AS (PARTITION BY order_id, charge)
),
returned AS (
    SELECT
        order_id, line_item_id,
        sum(quantity) AS units, sum(subtotal::VARCHAR::DECIMAL(18, 2)) AS paid_back
    FROM refunds_current_merge
    GROUP BY ALL
)
SELECT
    order_id, line_item_id, order_date, customer_id, product_id, quantity, net,
    max(share) FILTER (WHERE charge = 'shipping') AS shipping,
    max(share) FILTER (WHERE charge = 'tax') AS tax,
    coalesce(max(units), 0)::BIGINT AS refunded_units,
    coalesce(max(paid_back), 0) AS refunded
FROM shares LEFT JOIN returned USING (order_id, line_item_id)
GROUP BY ALL
