-- Each child line of the bulk order export, once per order line that claims it.
-- uses: order_export_lines
SELECT
    child.*,
    string_split(nullif(parent.id, ''), '/')[-1] AS order_id,
    parent.doc->>'name' AS order_name,
    timezone('UTC', try_cast(parent.doc->>'createdAt' AS TIMESTAMPTZ)) AS order_created_at
FROM order_export_lines AS child
JOIN order_export_lines AS parent
    ON parent.kind = 'order' AND parent.batch_id = child.batch_id AND parent.id = child.parent_id
