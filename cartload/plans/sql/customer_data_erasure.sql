-- uses: deleted_records_audit, customers_load, order_attributes_load
-- uses: orders_union_dialects, transactions_current_merge
WITH people AS (
    SELECT record_id AS customer_id FROM deleted_records_audit WHERE entity = 'customer'
), theirs AS (
    SELECT order_id FROM orders_union_dialects JOIN people USING (customer_id)
), counted AS (
    SELECT 'customers' AS table_name, false AS of_erased, count(COLUMNS(*)) FROM customers_load
    UNION ALL BY NAME
    SELECT 'customers' AS table_name, true AS of_erased, count(COLUMNS(*))
    FROM customers_load WHERE customer_id IN (FROM people)
    UNION ALL BY NAME
    SELECT 'orders' AS table_name, false AS of_erased, count(COLUMNS(*)) FROM orders_union_dialects
    UNION ALL BY NAME
    SELECT 'orders' AS table_name, true AS of_erased, count(COLUMNS(*))
    FROM orders_union_dialects WHERE order_id IN (FROM theirs)
    UNION ALL BY NAME
    SELECT 'order_attributes' AS table_name, false AS of_erased, count(COLUMNS(*))
    FROM order_attributes_load
    UNION ALL BY NAME
    SELECT 'order_attributes' AS table_name, true AS of_erased, count(COLUMNS(*))
    FROM order_attributes_load WHERE order_id IN (FROM theirs)
    UNION ALL BY NAME
    SELECT 'transactions' AS table_name, false AS of_erased, count(COLUMNS(*))
    FROM transactions_current_merge
    UNION ALL BY NAME
    SELECT 'transactions' AS table_name, true AS of_erased, count(COLUMNS(*))
    FROM transactions_current_merge WHERE order_id IN (FROM theirs)
), by_column AS (
    SELECT *, CASE table_name
        WHEN 'transactions' THEN column_name = 'card_last4'
        WHEN 'orders' THEN column_name IN (
            'customer_id', 'customer_email', 'contact_email', 'client_ip', 'note', 'cart_token',
            'landing_site', 'referring_site'
        ) OR column_name SIMILAR TO '(billing|shipping)_.*' AND column_name NOT LIKE '%country%'
        ELSE true
    END AS is_personal
    FROM (
        UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name, of_erased)) INTO NAME column_name VALUE n
    )
)
SELECT
    table_name,
    column_name,
    sum(if(of_erased, 0, n))::BIGINT AS values_before,
    values_before - sum(if(of_erased AND is_personal, n, 0))::BIGINT AS values_after
FROM by_column
GROUP BY table_name, column_name
