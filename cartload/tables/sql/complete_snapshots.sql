-- The discount deliveries with a definition and no malformed line.
-- uses: catalog_rows, feed_texts
SELECT batch_id FROM catalog_rows
EXCEPT
SELECT batch_id FROM feed_texts WHERE feed = 'bulk_discounts' AND malformed
