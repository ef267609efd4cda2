-- uses: mart_campaign_summary, mart_success_by_category, mart_duration_analysis, mart_goal_size_analysis, mart_monthly_trends, mart_staff_pick_impact
SELECT 'mart_campaign_summary' AS mart_name, CAST(count(*) AS BIGINT) AS row_count FROM mart_campaign_summary
UNION ALL SELECT 'mart_success_by_category', count(*) FROM mart_success_by_category
UNION ALL SELECT 'mart_duration_analysis', count(*) FROM mart_duration_analysis
UNION ALL SELECT 'mart_goal_size_analysis', count(*) FROM mart_goal_size_analysis
UNION ALL SELECT 'mart_monthly_trends', count(*) FROM mart_monthly_trends
UNION ALL SELECT 'mart_staff_pick_impact', count(*) FROM mart_staff_pick_impact
