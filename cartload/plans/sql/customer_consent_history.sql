-- uses: customer_rows
WITH versions AS (
    SELECT DISTINCT ON (customer_id, updated_at)
        customer_id::BIGINT AS customer_id,
        updated_at AS valid_from,
        email_marketing_state AS email_state,
        sms_marketing_state AS sms_state
    FROM customer_rows
    WHERE updated_at IS NOT NULL
    ORDER BY customer_id, updated_at, seq DESC
),
changes AS (
    SELECT * FROM versions
    QUALIFY [email_state, sms_state] IS DISTINCT FROM
        lag([email_state, sms_state]) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT
    customer_id,
    valid_from,
    lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
    email_state,
    sms_state,
    valid_to IS NULL AS is_current
FROM changes
