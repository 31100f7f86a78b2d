-- The raw runs without a malformed page of orders or customers.
SELECT * FROM raw_runs
WHERE batch_id NOT IN (
    SELECT batch_id FROM raw_files
    WHERE feed IN ('paged_orders', 'paged_customers') AND content <> ''
        AND NOT (json_valid(content) AND regexp_matches(content, '^\s*\{'))
)
