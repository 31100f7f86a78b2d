-- uses: customer_sales
WITH dated AS (
    SELECT *, date_trunc('month', min(created_at) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM customer_sales
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, created_at::DATE)::INTEGER AS months_since,
    count(DISTINCT customer_id) AS customers,
    cohort_size,
    customers / cohort_size AS retention,
    coalesce(sum(total), 0)::DECIMAL(18, 2) AS revenue
FROM dated
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL)
    USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
