-- uses: catalog_rows, complete_snapshots
WITH steps AS (
    SELECT batch_id, lag(batch_id) OVER (ORDER BY batch_id) AS previous_batch_id
    FROM complete_snapshots
    QUALIFY previous_batch_id IS NOT NULL
),
definitions AS (
    SELECT DISTINCT ON (batch_id, discount_id) * EXCLUDE (batch_id), batch_id AS taken_in
    FROM catalog_rows
    WHERE discount_id IS NOT NULL
    ORDER BY batch_id, discount_id, seq DESC
)
SELECT
    batch_id, discount_id, previous_batch_id,
    CASE WHEN was.seq IS NULL THEN 'added' WHEN now.seq IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    list_filter([
        if(was.code IS DISTINCT FROM now.code, 'code', NULL),
        if(was.ends_at IS DISTINCT FROM now.ends_at, 'ends_at', NULL),
        if(was.starts_at IS DISTINCT FROM now.starts_at, 'starts_at', NULL),
        if(was.status IS DISTINCT FROM now.status, 'status', NULL),
        if(was.title IS DISTINCT FROM now.title, 'title', NULL),
        if(was.usage_limit IS DISTINCT FROM now.usage_limit, 'usage_limit', NULL),
        if(was.value IS DISTINCT FROM now.value, 'value', NULL),
        if(was.value_type IS DISTINCT FROM now.value_type, 'value_type', NULL)
    ], lambda field: field IS NOT NULL AND was.seq + now.seq IS NOT NULL) AS changed_fields
FROM (SELECT * FROM steps JOIN definitions ON taken_in = previous_batch_id) AS was
FULL JOIN (SELECT * FROM steps JOIN definitions ON taken_in = batch_id) AS now
    USING (batch_id, previous_batch_id, discount_id)
WHERE change <> 'changed' OR len(changed_fields) > 0
