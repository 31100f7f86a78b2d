-- The distinct products of each sale.
-- uses: sold_lines
SELECT DISTINCT order_id, product_id FROM sold_lines WHERE product_id IS NOT NULL
