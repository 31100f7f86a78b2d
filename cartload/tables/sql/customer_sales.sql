-- The sales that have a customer and a time.
-- uses: sales
SELECT * FROM sales WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
