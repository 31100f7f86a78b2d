-- uses: deleted_records_audit, bulk_order_rows, customers_load, order_attributes_load
-- uses: orders_current_merge, transactions_current_merge, feed_texts
WITH people AS (
    SELECT record_id AS customer_id FROM deleted_records_audit WHERE entity = 'customer'
), buyers AS (
    SELECT order_id, customer_id FROM bulk_order_rows
    UNION
    SELECT id::VARCHAR, struct_extract(customer, 'id')::VARCHAR FROM paged_orders
), theirs AS (
    SELECT DISTINCT order_id, true AS erased FROM buyers JOIN people USING (customer_id)
), stored (table_name, batch_id, personal) AS (
    SELECT 'customers', batch_id, customer_id
    FROM customers_load ANTI JOIN people USING (customer_id)
    UNION ALL
    SELECT 'order_attributes', batch_id, raw_attributes
    FROM order_attributes_load ANTI JOIN theirs USING (order_id)
    WHERE batch_id NOT IN (
        SELECT batch_id FROM feed_texts WHERE feed = 'bulk_attributes' AND malformed
    )
    UNION ALL
    SELECT 'current_orders', batch_id, if(erased, NULL, customer_id)
    FROM orders_current_merge LEFT JOIN theirs USING (order_id)
    UNION ALL
    SELECT 'current_transactions', last_batch_id, if(erased, NULL, card_last4)
    FROM transactions_current_merge LEFT JOIN theirs USING (order_id)
)
SELECT table_name, batch_id, count(*) AS rows_total, count(personal) AS personal_rows
FROM stored
GROUP BY ALL
