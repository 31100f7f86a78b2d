-- uses: latest_attributes
WITH RECURSIVE held AS (
    SELECT id, 'email' AS kind, lower(trim(email, ' ')) AS identifier FROM paged_customers
    UNION SELECT id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM paged_customers
    UNION
    SELECT record.customer.id, 'visitor', visitor_id
    FROM paged_orders AS record JOIN latest_attributes ON order_id = record.id::VARCHAR
    WHERE record.customer.id IN (SELECT id FROM paged_customers)
),
spokes AS (
    SELECT id, min(id) OVER (PARTITION BY kind, identifier) AS hub FROM held WHERE identifier <> ''
),
links AS (SELECT id AS near, hub AS far FROM spokes UNION SELECT hub, id FROM spokes),
reached AS (
    SELECT id AS origin, id AS customer_id FROM paged_customers
    UNION
    SELECT origin, far FROM reached JOIN links ON near = customer_id AND far > origin
)
SELECT
    customer_id,
    min(origin) AS cluster_id,
    count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY customer_id
