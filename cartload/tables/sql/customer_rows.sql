-- Every customer record as a customers row.
SELECT
    id::VARCHAR AS customer_id,
    email, phone, first_name, last_name,
    timezone('UTC', try_cast(created_at AS TIMESTAMPTZ)) AS created_at,
    timezone('UTC', try_cast(updated_at AS TIMESTAMPTZ)) AS updated_at,
    state, verified_email, tax_exempt,
    accepts_marketing AS buyer_accepts_marketing,
    email_marketing_consent.state AS email_marketing_state,
    sms_marketing_consent.state AS sms_marketing_state,
    tags, currency, note,
    default_address.address1 AS default_address1,
    default_address.city AS default_city,
    default_address.province AS default_province,
    default_address.province_code AS default_province_code,
    default_address.country AS default_country,
    default_address.country_code AS default_country_code,
    default_address.zip AS default_zip,
    batch_id,
    seq
FROM paged_customers
