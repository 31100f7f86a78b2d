-- Each sale with its attribution, if it has any.
-- uses: sales, latest_attributes
SELECT total, total_price, latest_attributes.*
FROM sales LEFT JOIN latest_attributes ON latest_attributes.order_id = sales.order_id::VARCHAR
