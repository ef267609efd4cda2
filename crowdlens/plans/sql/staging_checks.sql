-- The seven declared checks on the staged rows; NULL passes min and max.
WITH v AS (
    SELECT 'campaign_id' AS column_name, 'unique' AS check_name,
           count(campaign_id) - count(DISTINCT campaign_id) AS violations FROM staged_campaigns
    UNION ALL SELECT 'campaign_id', 'not_null', count(*) FILTER (WHERE campaign_id IS NULL) FROM staged_campaigns
    UNION ALL SELECT 'is_successful', 'not_null', count(*) FILTER (WHERE is_successful IS NULL) FROM staged_campaigns
    UNION ALL SELECT 'main_category', 'not_null', count(*) FILTER (WHERE main_category IS NULL) FROM staged_campaigns
    UNION ALL SELECT 'country_code', 'not_null', count(*) FILTER (WHERE country_code IS NULL) FROM staged_campaigns
    UNION ALL SELECT 'campaign_duration_days', 'min', count(*) FILTER (WHERE campaign_duration_days < 1) FROM staged_campaigns
    UNION ALL SELECT 'campaign_duration_days', 'max', count(*) FILTER (WHERE campaign_duration_days > 120) FROM staged_campaigns
)
SELECT 'staging_campaigns' AS table_name, column_name, check_name, CAST(violations AS BIGINT) AS violations,
       violations = 0 AS passed
FROM v
