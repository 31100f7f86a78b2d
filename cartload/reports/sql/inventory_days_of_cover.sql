-- uses: sold_lines, latest_products, variant_records, run_windows
WITH stock AS (
    SELECT DISTINCT ON (product_id, variant_id)
        product_id,
        variant_id,
        variant->>'sku' AS sku,
        try_cast(variant->>'inventory_quantity' AS BIGINT) AS inventory_quantity
    FROM variant_records SEMI JOIN latest_products USING (seq, place)
    WHERE variant_id IS NOT NULL
    ORDER BY product_id, variant_id, variant_place DESC
),
demand AS (
    SELECT variant_id, sum(quantity)::BIGINT AS units
    FROM sold_lines
    WHERE created_at > (SELECT max(started_at) - INTERVAL 28 DAYS FROM run_windows)
        AND created_at <= (SELECT max(started_at) FROM run_windows)
    GROUP BY ALL
)
SELECT
    stock.*,
    coalesce(units, 0) AS units_28d,
    CASE WHEN units > 0 THEN 28 * if(inventory_quantity < 0, 0, inventory_quantity) / units END
        AS days_of_cover
FROM stock LEFT JOIN demand USING (variant_id)
