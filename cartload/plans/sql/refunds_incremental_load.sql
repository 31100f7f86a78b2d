-- uses: incremental_refund_rows
SELECT * EXCLUDE (seq, refund_place, place) FROM incremental_refund_rows
