-- uses: latest_transactions, transaction_records
SELECT * EXCLUDE (batch_id, seq, place, request_order_id) REPLACE (
    transaction_id::VARCHAR AS transaction_id,
    order_id::VARCHAR AS order_id,
    try_cast(amount AS DOUBLE) AS amount,
    parent_id::VARCHAR AS parent_id
)
FROM latest_transactions
JOIN (
    SELECT transaction_id, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
    FROM transaction_records
    GROUP BY ALL
) USING (transaction_id)
