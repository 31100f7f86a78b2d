-- uses: latest_transactions
WITH attempts AS (
    SELECT
        date_trunc('month', created_at)::DATE AS month,
        gateway,
        card_brand,
        status IN ('failure', 'error') AS failed,
        if(failed, error_code, NULL) AS reason,
        count(reason) OVER (PARTITION BY month, gateway, card_brand, reason) AS frequency
    FROM latest_transactions
    WHERE kind IN ('sale', 'authorization')
)
SELECT
    month, gateway, card_brand,
    count(*) AS attempts,
    count(*) FILTER (WHERE failed) AS failures,
    failures / count(*) AS failure_rate,
    first(reason ORDER BY frequency DESC, reason) AS top_error_code
FROM attempts
GROUP BY month, gateway, card_brand
