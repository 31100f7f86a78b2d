-- uses: variant_rows, latest_products
SELECT DISTINCT ON (product_id, variant_id) * EXCLUDE (seq, place, variant_place, product_updated_at)
FROM variant_rows SEMI JOIN latest_products USING (seq, place)
WHERE variant_id IS NOT NULL
ORDER BY product_id, variant_id, variant_place DESC
