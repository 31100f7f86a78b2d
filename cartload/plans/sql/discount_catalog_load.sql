-- uses: catalog_rows, complete_snapshots
SELECT * EXCLUDE (seq)
FROM catalog_rows
WHERE batch_id = (SELECT max(batch_id) FROM complete_snapshots)
