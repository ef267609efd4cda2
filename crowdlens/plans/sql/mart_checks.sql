-- uses: mart_campaign_summary, mart_success_by_category, mart_goal_size_analysis, mart_monthly_trends
WITH v AS (
    SELECT 'mart_campaign_summary' AS table_name, 'country_code' AS column_name, 'unique' AS check_name,
           count(country_code) - count(DISTINCT country_code) AS violations FROM mart_campaign_summary
    UNION ALL SELECT 'mart_campaign_summary', 'country_code', 'not_null', count(*) FILTER (WHERE country_code IS NULL) FROM mart_campaign_summary
    UNION ALL SELECT 'mart_campaign_summary', 'total_campaigns', 'not_null', count(*) FILTER (WHERE total_campaigns IS NULL) FROM mart_campaign_summary
    UNION ALL SELECT 'mart_success_by_category', 'main_category', 'not_null', count(*) FILTER (WHERE main_category IS NULL) FROM mart_success_by_category
    UNION ALL SELECT 'mart_success_by_category', 'total_campaigns', 'not_null', count(*) FILTER (WHERE total_campaigns IS NULL) FROM mart_success_by_category
    UNION ALL SELECT 'mart_goal_size_analysis', 'goal_bucket', 'not_null', count(*) FILTER (WHERE goal_bucket IS NULL) FROM mart_goal_size_analysis
    UNION ALL SELECT 'mart_goal_size_analysis', 'total_campaigns', 'not_null', count(*) FILTER (WHERE total_campaigns IS NULL) FROM mart_goal_size_analysis
    UNION ALL SELECT 'mart_monthly_trends', 'launch_year', 'not_null', count(*) FILTER (WHERE launch_year IS NULL) FROM mart_monthly_trends
    UNION ALL SELECT 'mart_monthly_trends', 'launch_month', 'not_null', count(*) FILTER (WHERE launch_month IS NULL) FROM mart_monthly_trends
)
SELECT table_name, column_name, check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM v
