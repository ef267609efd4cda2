-- Staging: finished campaigns (id present, state 0 or 1) in the typed 34-column model.
SELECT
    id AS campaign_id,
    slug AS campaign_slug,
    name AS campaign_name,
    blurb AS campaign_blurb,
    lower(regexp_replace(category, '^[\s\pZ\x0B\x{85}]+|[\s\pZ\x0B\x{85}]+$', '', 'g')) AS category_slug,
    CASE WHEN category LIKE '%/%' THEN lower(string_split(category, '/')[1])
         ELSE lower(regexp_replace(category, '^[\s\pZ\x0B\x{85}]+|[\s\pZ\x0B\x{85}]+$', '', 'g')) END AS main_category,
    CASE WHEN category LIKE '%/%' THEN lower(string_split(category, '/')[2]) END AS sub_category,
    upper(regexp_replace(country, '^[\s\pZ\x0B\x{85}]+|[\s\pZ\x0B\x{85}]+$', '', 'g')) AS country_code,
    country_displayable_name AS country_name,
    language AS content_language,
    state AS state_raw,
    coalesce(state = 1, false) AS is_successful,
    currency AS currency_code,
    round(goal * 100.0) / 100.0 + 0.0 AS goal_local,
    round(pledged * 100.0) / 100.0 + 0.0 AS pledged_local,
    round(usd_pledged * 100.0) / 100.0 + 0.0 AS pledged_usd,
    round(CAST(converted_pledged_amount AS DOUBLE) * 100.0) / 100.0 + 0.0 AS pledged_usd_converted,
    CASE WHEN fx_rate > 0 THEN round(goal / fx_rate * 100.0) / 100.0 + 0.0 END AS goal_usd,
    CASE WHEN goal > 0 THEN round(pledged / goal * 10000.0) / 10000.0 + 0.0 END AS funding_ratio,
    coalesce(goal > 0 AND pledged >= goal, false) AS is_overfunded,
    backers_count,
    CASE WHEN backers_count > 0 THEN round(usd_pledged / backers_count * 100.0) / 100.0 + 0.0 END AS avg_pledge_usd_per_backer,
    round(fx_rate * 1000000.0) / 1000000.0 + 0.0 AS fx_rate,
    round(static_usd_rate * 1000000.0) / 1000000.0 + 0.0 AS static_usd_rate,
    to_timestamp(launched_at) AS launched_at_ts,
    DATE '1970-01-01' + CAST(floor(launched_at / 86400) AS INTEGER) AS launched_date,
    CAST(year(DATE '1970-01-01' + CAST(floor(launched_at / 86400) AS INTEGER)) AS BIGINT) AS launch_year,
    CAST(month(DATE '1970-01-01' + CAST(floor(launched_at / 86400) AS INTEGER)) AS BIGINT) AS launch_month,
    to_timestamp(deadline) AS deadline_ts,
    DATE '1970-01-01' + CAST(floor(deadline / 86400) AS INTEGER) AS deadline_date,
    CAST(floor(deadline / 86400) - floor(launched_at / 86400) AS BIGINT) AS campaign_duration_days,
    to_timestamp(created_at) AS created_at_ts,
    staff_pick AS is_staff_pick,
    spotlight AS is_spotlight
FROM raw_campaigns
WHERE id IS NOT NULL AND state IN (0, 1)
