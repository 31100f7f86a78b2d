-- uses: variant_records
WITH versions AS (
    SELECT DISTINCT ON (variant_id, valid_from)
        variant_id,
        timezone('UTC', try_cast(variant->>'updated_at' AS TIMESTAMPTZ)) AS valid_from,
        product_id,
        try_cast(variant->>'price' AS DECIMAL(18, 2)) AS price,
        try_cast(variant->>'compare_at_price' AS DECIMAL(18, 2)) AS compare_at_price
    FROM variant_records
    WHERE variant_id IS NOT NULL AND valid_from IS NOT NULL
    ORDER BY variant_id, valid_from, seq DESC, place DESC, variant_place DESC
),
changes AS (
    SELECT * FROM versions
    QUALIFY [price, compare_at_price] IS DISTINCT FROM
        lag([price, compare_at_price]) OVER (PARTITION BY variant_id ORDER BY valid_from)
)
SELECT
    variant_id,
    valid_from,
    lead(valid_from) OVER (PARTITION BY variant_id ORDER BY valid_from) AS valid_to,
    product_id, price, compare_at_price
FROM changes
