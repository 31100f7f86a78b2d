-- uses: latest_bags
WITH readings AS (
    SELECT
        attribute,
        CASE WHEN context IS NOT NULL THEN 'valid' WHEN bag['ctx'] <> '' THEN 'broken'
            ELSE 'missing' END AS ctx_state,
        nullif(bag[attribute], '') AS flat,
        nullif(context->>('$.' || regexp_replace(attribute, '^([fl]t)_', '\1.')), '') AS embedded
    FROM (
        SELECT
            *,
            unnest(['visitor_id', 'ft_source', 'lt_source', 'lt_medium', 'lt_campaign']) AS attribute
        FROM latest_bags
    )
)
SELECT
    attribute,
    ctx_state,
    count(flat) FILTER (WHERE embedded IS NULL) AS flat_only,
    count(embedded) FILTER (WHERE flat IS NULL) AS context_only,
    count(*) FILTER (WHERE flat = embedded) AS agree,
    count(*) FILTER (WHERE flat <> embedded) AS conflict,
    count(*) FILTER (WHERE flat IS NULL AND embedded IS NULL) AS neither
FROM readings
GROUP BY ALL
