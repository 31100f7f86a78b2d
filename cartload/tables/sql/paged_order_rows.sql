-- Every paged order record as an orders row, inside a window or not.
-- uses: order_records
SELECT
    id::VARCHAR AS order_id,
    name AS order_name,
    order_number, confirmation_number,
    created_at, updated_at, processed_at, cancelled_at, closed_at,
    financial_status, fulfillment_status, cancel_reason, currency, presentment_currency,
    try_cast(current_total_price AS DOUBLE) AS current_total_price,
    try_cast(current_subtotal_price AS DOUBLE) AS current_subtotal_price,
    try_cast(current_total_discounts AS DOUBLE) AS current_total_discounts,
    try_cast(current_total_tax AS DOUBLE) AS current_total_tax,
    try_cast(total_price AS DOUBLE) AS total_price,
    try_cast(subtotal_price AS DOUBLE) AS subtotal_price,
    try_cast(total_discounts AS DOUBLE) AS total_discounts,
    try_cast(total_tax AS DOUBLE) AS total_tax,
    try_cast(total_shipping_price_set.shop_money.amount AS DOUBLE) AS total_shipping_price,
    try_cast(total_weight AS BIGINT) AS total_weight,
    record.customer.id::VARCHAR AS customer_id,
    record.customer.email AS customer_email,
    contact_email, customer_locale,
    buyer_accepts_marketing AS customer_accepts_marketing,
    source_name, tags, note, test, landing_site,
    browser_ip AS client_ip,
    to_json(coalesce(payment_gateway_names, []))::VARCHAR AS payment_gateway_names,
    referring_site, cart_token,
    billing_address.first_name AS billing_first_name,
    billing_address.last_name AS billing_last_name,
    billing_address.address1 AS billing_address1,
    billing_address.city AS billing_city,
    billing_address.province AS billing_province,
    billing_address.province_code AS billing_province_code,
    billing_address.country AS billing_country,
    billing_address.country_code AS billing_country_code,
    billing_address.zip AS billing_zip,
    billing_address.phone AS billing_phone,
    shipping_address.first_name AS shipping_first_name,
    shipping_address.last_name AS shipping_last_name,
    shipping_address.address1 AS shipping_address1,
    shipping_address.city AS shipping_city,
    shipping_address.province AS shipping_province,
    shipping_address.province_code AS shipping_province_code,
    shipping_address.country AS shipping_country,
    shipping_address.country_code AS shipping_country_code,
    shipping_address.zip AS shipping_zip,
    try_cast(shipping_address.latitude AS DOUBLE) AS shipping_latitude,
    try_cast(shipping_address.longitude AS DOUBLE) AS shipping_longitude,
    batch_id,
    seq
FROM order_records AS record
