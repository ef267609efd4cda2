-- uses: mart_campaign_summary
SELECT country_code, country_name, total_campaigns, avg_goal_usd, avg_pledged_usd, success_rate_pct,
       avg_funding_ratio, avg_pledged_usd >= avg_goal_usd AS meets_goal
FROM mart_campaign_summary
