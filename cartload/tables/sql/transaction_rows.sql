-- The transactions rows of every run, with the run's mode.
-- uses: feed_texts, order_records, run_windows, transaction_records
SELECT
    transaction_id::VARCHAR AS transaction_id,
    order_id::VARCHAR AS order_id,
    order_name, kind, gateway, status,
    try_cast(amount AS DOUBLE) AS amount,
    currency, card_brand, card_last4, payment_method, created_at, processed_at, error_code,
    parent_id::VARCHAR AS parent_id,
    batch_id,
    run_mode
FROM (
    SELECT batch_id, id AS request_order_id, name AS order_name, run_mode
    FROM order_records JOIN run_windows USING (batch_id)
    WHERE run_mode = 'backfill' OR updated_at >= cutoff
)
JOIN (
    SELECT batch_id, request_order_id, max(seq) AS seq
    FROM feed_texts
    WHERE feed = 'order_transactions' AND doc IS NOT NULL
    GROUP BY ALL
) USING (batch_id, request_order_id)
JOIN (SELECT DISTINCT * FROM transaction_records) USING (batch_id, request_order_id, seq)
