-- uses: order_export_lines
SELECT
    batch_id,
    if(kind IN ('line_item', 'discount', 'other_child') AND claimed IS NULL, 'orphan', kind)
        AS outcome,
    count(*) AS lines,
    min(seq) AS first_seq
FROM order_export_lines
LEFT JOIN (
    SELECT DISTINCT batch_id, id AS parent_id, true AS claimed
    FROM order_export_lines
    WHERE kind = 'order'
) USING (batch_id, parent_id)
GROUP BY ALL
