-- Every order line of the attribute export as an order_attributes row.
-- uses: attribute_bags
SELECT
    string_split(id, '/')[-1] AS order_id,
    doc->>'name' AS order_name,
    timezone('UTC', try_cast(doc->>'createdAt' AS TIMESTAMPTZ)) AS created_at,
    bag['ctx'] AS ctx,
    coalesce(nullif(bag['ctx_id'], ''), context->>'ctx_id') AS ctx_id,
    coalesce(nullif(bag['ctx_version'], ''), context->>'ctx_version') AS ctx_version,
    coalesce(nullif(bag['visitor_id'], ''), context->>'visitor_id') AS visitor_id,
    coalesce(nullif(bag['session_key'], ''), context->>'session_key') AS session_key,
    coalesce(nullif(bag['session_start'], ''), context->>'session_start') AS session_start,
    coalesce(nullif(bag['ft_source'], ''), context->>'$.ft.source') AS ft_source,
    coalesce(nullif(bag['ft_medium'], ''), context->>'$.ft.medium') AS ft_medium,
    coalesce(nullif(bag['ft_campaign'], ''), context->>'$.ft.campaign') AS ft_campaign,
    coalesce(nullif(bag['ft_content'], ''), context->>'$.ft.content') AS ft_content,
    coalesce(nullif(bag['ft_term'], ''), context->>'$.ft.term') AS ft_term,
    coalesce(nullif(bag['ft_id'], ''), context->>'$.ft.id') AS ft_id,
    coalesce(nullif(bag['ft_ad_id'], ''), context->>'$.ft.ad_id') AS ft_ad_id,
    coalesce(nullif(bag['lt_source'], ''), context->>'$.lt.source') AS lt_source,
    coalesce(nullif(bag['lt_medium'], ''), context->>'$.lt.medium') AS lt_medium,
    coalesce(nullif(bag['lt_campaign'], ''), context->>'$.lt.campaign') AS lt_campaign,
    coalesce(nullif(bag['lt_content'], ''), context->>'$.lt.content') AS lt_content,
    coalesce(nullif(bag['lt_term'], ''), context->>'$.lt.term') AS lt_term,
    coalesce(nullif(bag['lt_id'], ''), context->>'$.lt.id') AS lt_id,
    coalesce(nullif(bag['lt_ad_id'], ''), context->>'$.lt.ad_id') AS lt_ad_id,
    coalesce(nullif(bag['fbclid'], ''), context->>'$.click.fbclid') AS fbclid,
    coalesce(nullif(bag['ga_cid'], ''), context->>'$.ga.cid') AS ga_cid,
    coalesce(nullif(bag['ga_sid'], ''), context->>'$.ga.sid') AS ga_sid,
    coalesce(nullif(bag['ga_sn'], ''), context->>'$.ga.sn') AS ga_sn,
    coalesce(nullif(bag['session_landing_page'], ''), context->>'session_landing_page')
        AS session_landing_page,
    coalesce(nullif(bag['session_referrer_host'], ''), context->>'session_referrer_host')
        AS session_referrer_host,
    bag['edge_delivery_visitor_id'] AS edge_delivery_visitor_id,
    bag['edge_delivery_session_id'] AS edge_delivery_session_id,
    bag['edge_delivery_experiment_id'] AS edge_delivery_experiment_id,
    bag['_app_utm_source'] AS app_utm_source,
    bag['_app_utm_medium'] AS app_utm_medium,
    bag['_app_utm_campaign'] AS app_utm_campaign,
    bag['_app_utm_content'] AS app_utm_content,
    bag['_app_utm_term'] AS app_utm_term,
    bag['_app_utm_id'] AS app_utm_id,
    CASE WHEN bag IS NOT NULL THEN to_json(bag)::VARCHAR END AS raw_attributes,
    batch_id,
    seq,
    timezone('UTC', try_cast(doc->>'updatedAt' AS TIMESTAMPTZ)) AS updated_at
FROM attribute_bags
