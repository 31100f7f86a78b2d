-- uses: bulk_refund_rows
SELECT * EXCLUDE (seq) FROM bulk_refund_rows
