-- uses: product_rows, latest_products
SELECT DISTINCT * EXCLUDE (seq, place) FROM product_rows SEMI JOIN latest_products USING (seq, place)
