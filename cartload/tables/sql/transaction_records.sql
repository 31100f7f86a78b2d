-- Every transaction in a well-formed response.
-- uses: feed_texts
SELECT
    try_cast(element->>'id' AS BIGINT) AS transaction_id,
    try_cast(element->>'order_id' AS BIGINT) AS order_id,
    element->>'kind' AS kind,
    element->>'gateway' AS gateway,
    element->>'status' AS status,
    element->>'amount' AS amount,
    element->>'currency' AS currency,
    element->>'$.payment_details.credit_card_company' AS card_brand,
    element->>'$.payment_details.credit_card_number' AS card_last4,
    element->>'$.payment_details.payment_method_name' AS payment_method,
    timezone('UTC', try_cast(element->>'created_at' AS TIMESTAMPTZ)) AS created_at,
    timezone('UTC', try_cast(element->>'processed_at' AS TIMESTAMPTZ)) AS processed_at,
    element->>'error_code' AS error_code,
    try_cast(element->>'parent_id' AS BIGINT) AS parent_id,
    batch_id, seq, place, request_order_id
FROM (
    SELECT *, unnest(listed) AS element, generate_subscripts(listed, 1) AS place
    FROM (
        SELECT seq, batch_id, request_order_id, doc->'$.transactions[*]' AS listed
        FROM feed_texts
        WHERE feed = 'order_transactions'
    )
)
