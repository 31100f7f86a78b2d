-- The lines of the bulk order export, each with the kind that its keys give it.
-- uses: feed_texts
SELECT
    seq,
    batch_id,
    doc,
    doc->>'id' AS id,
    doc->>'__parentId' AS parent_id,
    CASE
        WHEN malformed THEN 'malformed'
        WHEN doc IS NULL THEN 'empty'
        WHEN NOT json_exists(doc, '__parentId')
            THEN if(json_exists(doc, 'number'), 'order', 'other_root')
        WHEN json_exists(doc, 'quantity') AND json_exists(doc, 'title') THEN 'line_item'
        WHEN json_exists(doc, 'allocationMethod') THEN 'discount'
        ELSE 'other_child'
    END AS kind
FROM feed_texts
WHERE feed = 'bulk_orders'
