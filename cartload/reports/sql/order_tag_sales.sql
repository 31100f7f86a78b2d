-- uses: current_order_versions
SELECT tag, count(*) AS orders, coalesce(sum(total), 0)::DECIMAL(18, 2) AS revenue
FROM (
    SELECT DISTINCT
        order_id,
        total_price::VARCHAR::DECIMAL(18, 2) AS total,
        lower(trim(unnest(if(is_paged, string_split(tags, ','), tags->>'$[*]')), ' ')) AS tag
    FROM current_order_versions
    WHERE test IS NOT TRUE AND cancelled_at IS NULL
)
WHERE tag <> ''
GROUP BY tag
