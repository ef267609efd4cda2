-- uses: mart_goal_size_analysis
SELECT goal_bucket, goal_bucket_label, total_campaigns, success_rate_pct FROM mart_goal_size_analysis
