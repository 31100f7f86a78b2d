-- The newest complete catalog, one row per normalised code.
-- uses: catalog_rows, complete_snapshots
SELECT DISTINCT ON (code) *
FROM (SELECT * REPLACE (upper(trim(code, ' ')) AS code) FROM catalog_rows)
WHERE code <> '' AND batch_id = (SELECT max(batch_id) FROM complete_snapshots)
ORDER BY code, seq DESC
