-- Each customer's latest row.
-- uses: customer_rows
SELECT DISTINCT ON (customer_id) * EXCLUDE (seq)
FROM customer_rows
ORDER BY customer_id, updated_at DESC NULLS LAST, seq DESC
