-- Each order's latest paged record.
-- uses: order_records
SELECT *, id AS order_id, record.customer.id AS customer_id
FROM order_records AS record
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, seq DESC) = 1
