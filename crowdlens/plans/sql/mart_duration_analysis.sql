-- Success and funding per campaign-length band (upper-inclusive), durations 1 to 120 days.
WITH b AS (
    SELECT *,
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
),
p AS (
    SELECT duration_bucket, duration_bucket_label,
        count(*) AS n,
        count(*) FILTER (WHERE is_successful) AS n_success,
        sum(CAST(round(goal_usd * 100) AS HUGEINT)) AS s_goal, count(goal_usd) AS c_goal,
        sum(CAST(round(pledged_usd * 100) AS HUGEINT)) AS s_pledged, count(pledged_usd) AS c_pledged,
        sum(CAST(backers_count AS HUGEINT)) AS s_backers, count(backers_count) AS c_backers,
        sum(CAST(round(funding_ratio * 10000) AS HUGEINT)) AS s_ratio, count(funding_ratio) AS c_ratio
    FROM b GROUP BY duration_bucket, duration_bucket_label
)
SELECT duration_bucket, duration_bucket_label,
    CAST(n AS BIGINT) AS total_campaigns,
    CAST(n_success AS BIGINT) AS successful_campaigns,
    CAST((2 * 10000 * CAST(n_success AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 100 AS success_rate_pct,
    CASE WHEN c_goal > 0 THEN CAST(sign(s_goal) * ((2 * abs(s_goal) + c_goal) // (2 * c_goal)) AS DOUBLE) / 100 END AS avg_goal_usd,
    CASE WHEN c_pledged > 0 THEN CAST(sign(s_pledged) * ((2 * abs(s_pledged) + c_pledged) // (2 * c_pledged)) AS DOUBLE) / 100 END AS avg_pledged_usd,
    CASE WHEN c_backers > 0 THEN CAST(sign(s_backers) * ((2 * 10 * abs(s_backers) + c_backers) // (2 * c_backers)) AS DOUBLE) / 10 END AS avg_backers,
    CASE WHEN c_ratio > 0 THEN CAST(sign(s_ratio) * ((2 * abs(s_ratio) + c_ratio) // (2 * c_ratio)) AS DOUBLE) / 10000 END AS avg_funding_ratio
FROM p
ORDER BY duration_bucket
