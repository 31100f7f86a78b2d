-- uses: attributed_sales
SELECT
    model,
    nullif(lower(trim(touch[1], ' ')), '') AS source,
    nullif(lower(trim(touch[2], ' ')), '') AS medium,
    nullif(lower(trim(touch[3], ' ')), '') AS campaign,
    count(*) AS orders,
    coalesce(sum(total), 0)::DECIMAL(18, 2) AS revenue
FROM (
    SELECT 'first_touch' AS model, [ft_source, ft_medium, ft_campaign] AS touch, total
    FROM attributed_sales
    UNION ALL
    SELECT 'last_touch', [lt_source, lt_medium, lt_campaign], total FROM attributed_sales
)
GROUP BY ALL
