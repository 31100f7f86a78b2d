-- uses: sales
WITH links AS (
    SELECT
        order_id,
        total,
        split_part(landing_site, '#', 1) AS link,
        split_part(link, '?', 1) AS path,
        string_split(link[length(path) + 2:], '&') AS parameters
    FROM sales
    WHERE landing_site <> ''
),
written AS (
    SELECT DISTINCT ON (order_id, name)
        order_id, split_part(parameter, '=', 1) AS name, parameter[length(name) + 2:] AS raw
    FROM (
        SELECT order_id, unnest(parameters) AS parameter, generate_subscripts(parameters, 1) AS place
        FROM links
    )
    ORDER BY order_id, name, place
),
decoded AS (
    SELECT
        order_id,
        name,
        CASE
            WHEN regexp_replace(raw, '%[0-9A-Fa-f]{2}', '', 'g') LIKE '%\%%' ESCAPE '\' THEN raw
            ELSE coalesce(try(url_decode(replace(raw, '+', ' '))), raw)
        END AS value
    FROM written
)
SELECT
    path,
    nullif(lower(trim(source.value, ' ')), '') AS utm_source,
    nullif(lower(trim(campaign.value, ' ')), '') AS utm_campaign,
    count(*) AS orders,
    coalesce(sum(total), 0)::DECIMAL(18, 2) AS revenue
FROM links
LEFT JOIN (SELECT * FROM decoded WHERE name = 'utm_source') AS source USING (order_id)
LEFT JOIN (SELECT * FROM decoded WHERE name = 'utm_campaign') AS campaign USING (order_id)
GROUP BY ALL
