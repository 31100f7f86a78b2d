-- uses: current_order_versions, bulk_discount_rows, incremental_discount_rows
SELECT DISTINCT ON (order_id, place) * EXCLUDE (seq, place)
FROM (
    SELECT * FROM incremental_discount_rows
    WHERE seq IN (SELECT seq FROM current_order_versions WHERE is_paged)
    UNION ALL
    SELECT *, seq FROM bulk_discount_rows
    SEMI JOIN (SELECT * FROM current_order_versions WHERE NOT is_paged) USING (order_id, batch_id)
)
