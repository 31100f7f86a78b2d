-- The latest records that are neither tests nor cancelled, with their total in cents.
-- uses: latest_orders
SELECT *, try_cast(total_price AS DECIMAL(18, 2)) AS total
FROM latest_orders
WHERE test IS NOT TRUE AND cancelled_at IS NULL
