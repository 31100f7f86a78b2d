-- uses: order_export_lines
SELECT
    batch_id,
    parent_id,
    count(*) AS children,
    coalesce(list(id ORDER BY seq) FILTER (WHERE id IS NOT NULL), []) AS child_ids,
    coalesce(any_value(claims), 0) AS order_lines
FROM order_export_lines
LEFT JOIN (
    SELECT batch_id, id AS parent_id, count(*) AS claims
    FROM order_export_lines
    WHERE kind = 'order'
    GROUP BY batch_id, id
) USING (batch_id, parent_id)
WHERE parent_id IS NOT NULL
GROUP BY ALL
