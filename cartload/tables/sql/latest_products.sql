-- Each product's latest record.
-- uses: product_records
SELECT DISTINCT ON (product_id) *
FROM product_records
WHERE product_id IS NOT NULL
ORDER BY product_id, updated_at DESC NULLS LAST, seq DESC, place DESC
