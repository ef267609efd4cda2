-- Success rate per duration band (1 to 120 days, upper-inclusive), split by main_category.
WITH b AS (
    SELECT main_category, is_successful,
        CASE WHEN campaign_duration_days <= 7 THEN '1_1_to_7_days'
             WHEN campaign_duration_days <= 14 THEN '2_8_to_14_days'
             WHEN campaign_duration_days <= 21 THEN '3_15_to_21_days'
             WHEN campaign_duration_days <= 30 THEN '4_22_to_30_days'
             WHEN campaign_duration_days <= 45 THEN '5_31_to_45_days'
             WHEN campaign_duration_days <= 60 THEN '6_46_to_60_days'
             ELSE '7_over_60_days' END AS duration_bucket,
        CASE WHEN campaign_duration_days <= 7 THEN '1–7 days'
             WHEN campaign_duration_days <= 14 THEN '8–14 days'
             WHEN campaign_duration_days <= 21 THEN '15–21 days'
             WHEN campaign_duration_days <= 30 THEN '22–30 days'
             WHEN campaign_duration_days <= 45 THEN '31–45 days'
             WHEN campaign_duration_days <= 60 THEN '46–60 days'
             ELSE 'Over 60 days' END AS duration_bucket_label
    FROM staged_campaigns
    WHERE campaign_duration_days BETWEEN 1 AND 120
)
SELECT main_category, duration_bucket, duration_bucket_label, CAST(count(*) AS BIGINT) AS total_campaigns,
       CAST(count(*) FILTER (WHERE is_successful) AS BIGINT) AS successful_campaigns,
       CAST((2 * 10000 * CAST(count(*) FILTER (WHERE is_successful) AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS success_rate_pct
FROM b
GROUP BY main_category, duration_bucket, duration_bucket_label
