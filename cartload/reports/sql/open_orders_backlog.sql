-- uses: order_records, run_windows
WITH states AS (
    SELECT run_windows.batch_id, started_at, order_records.* EXCLUDE (batch_id)
    FROM run_windows JOIN order_records ON updated_at <= started_at
    QUALIFY row_number() OVER (
        PARTITION BY run_windows.batch_id, id ORDER BY updated_at DESC, seq DESC
    ) = 1
)
SELECT
    batch_id,
    count(id) AS open_orders,
    count(*) FILTER (WHERE fulfillment_status = 'partial') AS partly_shipped,
    count(*) FILTER (WHERE created_at + INTERVAL 48 HOURS < started_at) AS over_2_days,
    count(*) FILTER (WHERE created_at + INTERVAL 168 HOURS < started_at) AS over_7_days,
    coalesce(sum(try_cast(current_total_price AS DECIMAL(18, 2))), 0)::DECIMAL(18, 2) AS open_value,
    min(created_at) AS oldest_created_at
FROM load_runs
LEFT JOIN (
    FROM states
    WHERE created_at <= started_at AND test IS NOT TRUE AND cancelled_at IS NULL
        AND closed_at IS NULL AND fulfillment_status IS DISTINCT FROM 'fulfilled'
) USING (batch_id)
GROUP BY batch_id
