-- Each transaction's last copy.
-- uses: transaction_records
SELECT DISTINCT ON (transaction_id) *
FROM transaction_records
WHERE transaction_id IS NOT NULL
ORDER BY transaction_id, seq DESC, place DESC
