-- uses: attributed_sales
SELECT
    edge_delivery_experiment_id AS experiment_id,
    count(*) AS orders,
    count(DISTINCT nullif(edge_delivery_visitor_id, '')) AS visitors,
    avg(try_cast(total_price AS DOUBLE)) AS mean_value,
    median(try_cast(total_price AS DOUBLE)) AS median_value,
    stddev_samp(try_cast(total_price AS DOUBLE)) AS stddev_value
FROM attributed_sales
WHERE edge_delivery_experiment_id <> ''
GROUP BY ALL
