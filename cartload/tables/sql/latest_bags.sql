-- The last attribute bag per whole order id.
-- uses: attribute_bags
SELECT DISTINCT ON (id) * FROM attribute_bags WHERE id IS NOT NULL ORDER BY id, seq DESC
