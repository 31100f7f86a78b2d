-- uses: latest_bags
WITH per_order AS (
    SELECT id, attribute_key, count(*) AS listings, nullif(bag[attribute_key], '') AS value
    FROM (SELECT id, bag, unnest(entries)->>'key' AS attribute_key FROM latest_bags)
    WHERE attribute_key <> ''
    GROUP BY ALL
)
SELECT
    attribute_key,
    count(*) AS orders,
    count(*) FILTER (WHERE listings > 1) AS repeated,
    count(value) AS filled,
    count(DISTINCT value) AS distinct_values,
    first(value ORDER BY frequency DESC, value) AS top_value
FROM (SELECT *, count(value) OVER (PARTITION BY attribute_key, value) AS frequency FROM per_order)
GROUP BY ALL
