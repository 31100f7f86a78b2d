-- The orders rows of every bulk export.
-- uses: order_export_lines
SELECT
    string_split(nullif(id, ''), '/')[-1] AS order_id,
    doc->>'name' AS order_name,
    try_cast(doc->>'number' AS BIGINT) AS order_number,
    doc->>'confirmationNumber' AS confirmation_number,
    timezone('UTC', try_cast(doc->>'createdAt' AS TIMESTAMPTZ)) AS created_at,
    timezone('UTC', try_cast(doc->>'updatedAt' AS TIMESTAMPTZ)) AS updated_at,
    timezone('UTC', try_cast(doc->>'processedAt' AS TIMESTAMPTZ)) AS processed_at,
    timezone('UTC', try_cast(doc->>'cancelledAt' AS TIMESTAMPTZ)) AS cancelled_at,
    timezone('UTC', try_cast(doc->>'closedAt' AS TIMESTAMPTZ)) AS closed_at,
    doc->>'displayFinancialStatus' AS financial_status,
    doc->>'displayFulfillmentStatus' AS fulfillment_status,
    doc->>'cancelReason' AS cancel_reason,
    doc->>'currencyCode' AS currency,
    doc->>'presentmentCurrencyCode' AS presentment_currency,
    try_cast(doc->>'$.currentTotalPriceSet.shopMoney.amount' AS DOUBLE) AS current_total_price,
    try_cast(doc->>'$.currentSubtotalPriceSet.shopMoney.amount' AS DOUBLE)
        AS current_subtotal_price,
    try_cast(doc->>'$.currentTotalDiscountsSet.shopMoney.amount' AS DOUBLE)
        AS current_total_discounts,
    try_cast(doc->>'$.currentTotalTaxSet.shopMoney.amount' AS DOUBLE) AS current_total_tax,
    try_cast(doc->>'$.totalPriceSet.shopMoney.amount' AS DOUBLE) AS total_price,
    try_cast(doc->>'$.subtotalPriceSet.shopMoney.amount' AS DOUBLE) AS subtotal_price,
    try_cast(doc->>'$.totalDiscountsSet.shopMoney.amount' AS DOUBLE) AS total_discounts,
    try_cast(doc->>'$.totalTaxSet.shopMoney.amount' AS DOUBLE) AS total_tax,
    try_cast(doc->>'$.totalShippingPriceSet.shopMoney.amount' AS DOUBLE) AS total_shipping_price,
    try_cast(doc->>'totalWeight' AS BIGINT) AS total_weight,
    string_split(nullif(doc->>'$.customer.id', ''), '/')[-1] AS customer_id,
    doc->>'$.customer.email' AS customer_email,
    doc->>'email' AS contact_email,
    doc->>'customerLocale' AS customer_locale,
    try_cast(doc->>'customerAcceptsMarketing' AS BOOLEAN) AS customer_accepts_marketing,
    doc->>'sourceName' AS source_name,
    coalesce(doc->>'tags', '[]') AS tags,
    doc->>'note' AS note,
    try_cast(doc->>'test' AS BOOLEAN) AS test,
    doc->>'registeredSourceUrl' AS landing_site,
    doc->>'clientIp' AS client_ip,
    coalesce(doc->>'paymentGatewayNames', '[]') AS payment_gateway_names,
    NULL::VARCHAR AS referring_site,
    NULL::VARCHAR AS cart_token,
    doc->>'$.billingAddress.firstName' AS billing_first_name,
    doc->>'$.billingAddress.lastName' AS billing_last_name,
    doc->>'$.billingAddress.address1' AS billing_address1,
    doc->>'$.billingAddress.city' AS billing_city,
    doc->>'$.billingAddress.province' AS billing_province,
    doc->>'$.billingAddress.provinceCode' AS billing_province_code,
    doc->>'$.billingAddress.country' AS billing_country,
    doc->>'$.billingAddress.countryCode' AS billing_country_code,
    doc->>'$.billingAddress.zip' AS billing_zip,
    doc->>'$.billingAddress.phone' AS billing_phone,
    doc->>'$.shippingAddress.firstName' AS shipping_first_name,
    doc->>'$.shippingAddress.lastName' AS shipping_last_name,
    doc->>'$.shippingAddress.address1' AS shipping_address1,
    doc->>'$.shippingAddress.city' AS shipping_city,
    doc->>'$.shippingAddress.province' AS shipping_province,
    doc->>'$.shippingAddress.provinceCode' AS shipping_province_code,
    doc->>'$.shippingAddress.country' AS shipping_country,
    doc->>'$.shippingAddress.countryCode' AS shipping_country_code,
    doc->>'$.shippingAddress.zip' AS shipping_zip,
    try_cast(doc->>'$.shippingAddress.latitude' AS DOUBLE) AS shipping_latitude,
    try_cast(doc->>'$.shippingAddress.longitude' AS DOUBLE) AS shipping_longitude,
    batch_id,
    seq
FROM order_export_lines
WHERE kind = 'order'
