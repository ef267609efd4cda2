-- uses: mart_monthly_trends
SELECT month_start, total_campaigns, success_rate_pct, avg_pledged_usd FROM mart_monthly_trends
