-- Each order's winning version from either dialect.
-- uses: bulk_order_rows, incremental_order_rows
SELECT *
FROM (
    SELECT *, false AS is_paged FROM bulk_order_rows
    UNION ALL
    SELECT *, true FROM incremental_order_rows
)
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, batch_id DESC, is_paged DESC, seq DESC
) = 1
