-- uses: current_order_versions, bulk_line_item_rows, incremental_line_item_rows
SELECT DISTINCT ON (order_id, line_item_id) * EXCLUDE (seq, place)
FROM (
    SELECT * FROM incremental_line_item_rows
    WHERE seq IN (SELECT seq FROM current_order_versions WHERE is_paged)
    UNION ALL
    SELECT *, seq FROM bulk_line_item_rows
    SEMI JOIN (SELECT * FROM current_order_versions WHERE NOT is_paged) USING (order_id, batch_id)
)
WHERE line_item_id IS NOT NULL
ORDER BY order_id, line_item_id, place DESC
