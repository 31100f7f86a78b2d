-- uses: code_uses, catalog_by_code, sold_lines
SELECT * FROM (
    SELECT
        order_id,
        code,
        unnest([
            if(sale.created_at < starts_at, 'too_early', NULL),
            if(sale.created_at > ends_at, 'too_late', NULL),
            if(coalesce(units, 0) < minimum_quantity, 'too_few_units', NULL),
            if(purchase < minimum_purchase_amount::DECIMAL(28, 8), 'too_small', NULL),
            if(applies_once_per_customer AND customer_id IS NOT NULL AND own_turn > 1,
                'repeat_use', NULL),
            if(turn > usage_limit, 'over_limit', NULL)
        ]) AS breach,
        discount_id
    FROM (
        SELECT
            *,
            try_cast(subtotal_price AS DECIMAL(28, 8))
                + try_cast(total_discounts AS DECIMAL(28, 8)) AS purchase,
            row_number() OVER (PARTITION BY code ORDER BY created_at, order_id) AS turn,
            row_number() OVER (PARTITION BY code, customer_id ORDER BY created_at, order_id)
                AS own_turn
        FROM code_uses
        WHERE created_at IS NOT NULL
    ) AS sale
    JOIN catalog_by_code USING (code)
    LEFT JOIN (SELECT order_id, sum(quantity) AS units FROM sold_lines GROUP BY ALL) USING (order_id)
)
WHERE breach IS NOT NULL
