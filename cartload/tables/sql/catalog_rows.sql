-- The discount_catalog rows of every snapshot, complete or not.
-- uses: feed_texts
WITH code_lines AS (
    SELECT batch_id, doc->>'__parentId' AS id, arg_min(doc, seq) AS code_line
    FROM feed_texts
    WHERE feed = 'bulk_discounts'
    GROUP BY ALL
),
definitions AS (
    SELECT
        *,
        coalesce(discount->>'__typename', '') AS kind,
        json_exists(discount, '$.customerGets.value.percentage') AS is_percentage,
        CASE
            WHEN json_exists(discount, '$.codes.edges[0]') THEN discount->'$.codes.edges[0].node'
            ELSE code_line
        END AS first_code
    FROM (
        SELECT seq, batch_id, doc->>'id' AS id, doc->'discount' AS discount
        FROM feed_texts
        WHERE feed = 'bulk_discounts' AND NOT json_exists(doc, '__parentId')
    )
    LEFT JOIN code_lines USING (batch_id, id)
)
SELECT
    id AS discount_id,
    discount->>'title' AS title,
    first_code->>'code' AS code,
    discount->>'status' AS status,
    kind AS discount_type,
    CASE
        WHEN is_percentage THEN 'percentage'
        WHEN json_exists(discount, '$.customerGets.value.amount') THEN 'fixed_amount'
        WHEN kind LIKE '%FreeShipping%' THEN 'free_shipping'
    END AS value_type,
    CASE
        WHEN is_percentage THEN try_cast(discount->>'$.customerGets.value.percentage' AS DOUBLE)
        ELSE try_cast(discount->>'$.customerGets.value.amount.amount' AS DOUBLE)
    END AS value,
    if(kind LIKE '%FreeShipping%', 'shipping_line', 'line_item') AS target_type,
    if(kind LIKE '%Bxgy%', 'across', 'each') AS allocation_method,
    try_cast(discount->>'$.minimumRequirement.greaterThanOrEqualToSubtotal.amount' AS DOUBLE)
        AS minimum_purchase_amount,
    try_cast(discount->>'$.minimumRequirement.greaterThanOrEqualToQuantity' AS BIGINT)
        AS minimum_quantity,
    CASE
        WHEN (discount->>'$.customerSelection.allCustomers') = 'true' THEN 'all'
        ELSE coalesce(discount->>'$.customerSelection.__typename', 'specific')
    END AS customer_selection,
    try_cast(discount->>'appliesOncePerCustomer' AS BOOLEAN) AS applies_once_per_customer,
    try_cast(discount->>'usageLimit' AS BIGINT) AS usage_limit,
    try_cast(first_code->>'asyncUsageCount' AS BIGINT) AS times_used,
    try_cast(discount->>'$.combinesWith.orderDiscounts' AS BOOLEAN)
        AS combines_with_order_discounts,
    try_cast(discount->>'$.combinesWith.productDiscounts' AS BOOLEAN)
        AS combines_with_product_discounts,
    try_cast(discount->>'$.combinesWith.shippingDiscounts' AS BOOLEAN)
        AS combines_with_shipping_discounts,
    timezone('UTC', try_cast(discount->>'startsAt' AS TIMESTAMPTZ)) AS starts_at,
    timezone('UTC', try_cast(discount->>'endsAt' AS TIMESTAMPTZ)) AS ends_at,
    timezone('UTC', try_cast(discount->>'createdAt' AS TIMESTAMPTZ)) AS created_at,
    timezone('UTC', try_cast(discount->>'updatedAt' AS TIMESTAMPTZ)) AS updated_at,
    batch_id,
    seq
FROM definitions
