-- The paged order records with their times as instants.
SELECT * REPLACE (
    timezone('UTC', try_cast(created_at AS TIMESTAMPTZ)) AS created_at,
    timezone('UTC', try_cast(updated_at AS TIMESTAMPTZ)) AS updated_at,
    timezone('UTC', try_cast(processed_at AS TIMESTAMPTZ)) AS processed_at,
    timezone('UTC', try_cast(cancelled_at AS TIMESTAMPTZ)) AS cancelled_at,
    timezone('UTC', try_cast(closed_at AS TIMESTAMPTZ)) AS closed_at
)
FROM paged_orders
