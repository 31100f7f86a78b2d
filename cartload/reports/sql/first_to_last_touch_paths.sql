-- uses: latest_attributes
SELECT *, orders / sum(orders) OVER (PARTITION BY first_source) AS share
FROM (
    SELECT
        nullif(lower(trim(ft_source, ' ')), '') AS first_source,
        nullif(lower(trim(lt_source, ' ')), '') AS last_source,
        count(*) AS orders,
        count(DISTINCT nullif(visitor_id, '')) AS visitors
    FROM latest_attributes
    GROUP BY ALL
)
