-- Success per (duration band, goal band) of campaigns with a length of 1 to 120 days and a USD goal.
WITH b AS (
    SELECT is_successful,
        CASE WHEN campaign_duration_days <= 7 THEN '1_1_to_7_days'
             WHEN campaign_duration_days <= 14 THEN '2_8_to_14_days'
             WHEN campaign_duration_days <= 21 THEN '3_15_to_21_days'
             WHEN campaign_duration_days <= 30 THEN '4_22_to_30_days'
             WHEN campaign_duration_days <= 45 THEN '5_31_to_45_days'
             WHEN campaign_duration_days <= 60 THEN '6_46_to_60_days'
             ELSE '7_over_60_days' END AS duration_bucket,
        CASE WHEN goal_usd < 1000 THEN '1_under_1k'
             WHEN goal_usd < 5000 THEN '2_1k_to_5k'
             WHEN goal_usd < 10000 THEN '3_5k_to_10k'
             WHEN goal_usd < 25000 THEN '4_10k_to_25k'
             WHEN goal_usd < 50000 THEN '5_25k_to_50k'
             WHEN goal_usd < 100000 THEN '6_50k_to_100k'
             ELSE '7_over_100k' END AS goal_bucket
    FROM staged_campaigns
    WHERE campaign_duration_days BETWEEN 1 AND 120 AND goal_usd IS NOT NULL
)
SELECT duration_bucket, goal_bucket, CAST(count(*) AS BIGINT) AS total_campaigns,
       CAST(count(*) FILTER (WHERE is_successful) AS BIGINT) AS successful_campaigns,
       CAST((2 * 10000 * CAST(count(*) FILTER (WHERE is_successful) AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS success_rate_pct
FROM b
GROUP BY duration_bucket, goal_bucket
