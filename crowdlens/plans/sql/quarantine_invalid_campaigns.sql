-- One row per staged row and staging check it fails.
WITH s AS (SELECT *, count(*) OVER (PARTITION BY campaign_id) AS copies FROM staged_campaigns),
r AS (
    SELECT campaign_id, 'null_campaign_id' AS reason, main_category, country_code, campaign_duration_days FROM s WHERE campaign_id IS NULL
    UNION ALL SELECT campaign_id, 'duplicate_id', main_category, country_code, campaign_duration_days FROM s WHERE campaign_id IS NOT NULL AND copies > 1
    UNION ALL SELECT campaign_id, 'null_is_successful', main_category, country_code, campaign_duration_days FROM s WHERE is_successful IS NULL
    UNION ALL SELECT campaign_id, 'null_main_category', main_category, country_code, campaign_duration_days FROM s WHERE main_category IS NULL
    UNION ALL SELECT campaign_id, 'null_country_code', main_category, country_code, campaign_duration_days FROM s WHERE country_code IS NULL
    UNION ALL SELECT campaign_id, 'duration_below_min', main_category, country_code, campaign_duration_days FROM s WHERE campaign_duration_days < 1
    UNION ALL SELECT campaign_id, 'duration_above_max', main_category, country_code, campaign_duration_days FROM s WHERE campaign_duration_days > 120
)
SELECT * FROM r
