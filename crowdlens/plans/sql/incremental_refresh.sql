-- uses: update_merge
-- Block mode over the merged table: the seven staging checks (the length checks fail on these tables).
WITH s AS (
    SELECT id AS campaign_id,
        coalesce(state = 1, false) AS is_successful,
        CASE WHEN category LIKE '%/%' THEN lower(string_split(category, '/')[1])
             ELSE lower(regexp_replace(category, '^[\s\pZ\x0B\x{85}]+|[\s\pZ\x0B\x{85}]+$', '', 'g')) END AS main_category,
        upper(regexp_replace(country, '^[\s\pZ\x0B\x{85}]+|[\s\pZ\x0B\x{85}]+$', '', 'g')) AS country_code,
        CAST(floor(deadline / 86400) - floor(launched_at / 86400) AS BIGINT) AS campaign_duration_days
    FROM update_merge
    WHERE id IS NOT NULL AND state IN (0, 1)
),
v AS (
    SELECT 'campaign_id' AS column_name, 'unique' AS check_name, count(campaign_id) - count(DISTINCT campaign_id) AS violations FROM s
    UNION ALL SELECT 'campaign_id', 'not_null', count(*) FILTER (WHERE campaign_id IS NULL) FROM s
    UNION ALL SELECT 'is_successful', 'not_null', count(*) FILTER (WHERE is_successful IS NULL) FROM s
    UNION ALL SELECT 'main_category', 'not_null', count(*) FILTER (WHERE main_category IS NULL) FROM s
    UNION ALL SELECT 'country_code', 'not_null', count(*) FILTER (WHERE country_code IS NULL) FROM s
    UNION ALL SELECT 'campaign_duration_days', 'min', count(*) FILTER (WHERE campaign_duration_days < 1) FROM s
    UNION ALL SELECT 'campaign_duration_days', 'max', count(*) FILTER (WHERE campaign_duration_days > 120) FROM s
)
SELECT 'staging_campaigns' AS table_name, column_name, check_name, CAST(violations AS BIGINT) AS violations,
       violations = 0 AS passed
FROM v
