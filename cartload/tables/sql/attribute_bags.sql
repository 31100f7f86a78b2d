-- Every order line of the attribute export, with its bag as a map and its context as JSON.
-- uses: feed_texts
WITH lines AS (
    SELECT seq, batch_id, doc, doc->>'id' AS id, doc->'$.customAttributes[*]' AS entries
    FROM feed_texts
    WHERE feed = 'bulk_attributes' AND json_exists(doc, 'name') AND NOT json_exists(doc, '__parentId')
),
last_values AS (
    SELECT
        seq,
        entry->>'key' AS key,
        last(entry->>'value' ORDER BY place) AS value,
        min(place) AS first_place
    FROM (SELECT seq, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM lines)
    GROUP BY ALL
),
bags AS (
    SELECT seq, map(list(key ORDER BY first_place), list(value ORDER BY first_place)) AS bag
    FROM last_values
    WHERE key <> ''
    GROUP BY seq
)
SELECT
    *,
    CASE WHEN regexp_matches(bag['ctx'], '^\s*\{') THEN try_cast(bag['ctx'] AS JSON) END AS context
FROM lines LEFT JOIN bags USING (seq)
