-- uses: sold_lines, variant_price_history
SELECT
    order_id,
    place::INTEGER AS line_position,
    line.variant_id,
    line.price,
    period.price AS list_price,
    valid_from AS list_price_since,
    period.price - line.price AS markdown
FROM sold_lines AS line
LEFT JOIN variant_price_history AS period
    ON period.variant_id = line.variant_id
    AND created_at >= valid_from
    AND created_at < coalesce(valid_to, 'infinity')
