-- Success and funding per USD goal band (upper-exclusive) of campaigns with a known USD goal.
WITH b AS (
    SELECT *,
        CASE WHEN goal_usd < 1000 THEN '1_under_1k'
             WHEN goal_usd < 5000 THEN '2_1k_to_5k'
             WHEN goal_usd < 10000 THEN '3_5k_to_10k'
             WHEN goal_usd < 25000 THEN '4_10k_to_25k'
             WHEN goal_usd < 50000 THEN '5_25k_to_50k'
             WHEN goal_usd < 100000 THEN '6_50k_to_100k'
             ELSE '7_over_100k' END AS goal_bucket,
        CASE WHEN goal_usd < 1000 THEN 'Under $1k'
             WHEN goal_usd < 5000 THEN '$1k – $5k'
             WHEN goal_usd < 10000 THEN '$5k – $10k'
             WHEN goal_usd < 25000 THEN '$10k – $25k'
             WHEN goal_usd < 50000 THEN '$25k – $50k'
             WHEN goal_usd < 100000 THEN '$50k – $100k'
             ELSE 'Over $100k' END AS goal_bucket_label
    FROM staged_campaigns
    WHERE goal_usd IS NOT NULL
),
p AS (
    SELECT goal_bucket, goal_bucket_label,
        count(*) AS n,
        count(*) FILTER (WHERE is_successful) AS n_success,
        sum(CAST(round(goal_usd * 100) AS HUGEINT)) AS s_goal, count(goal_usd) AS c_goal,
        sum(CAST(round(pledged_usd * 100) AS HUGEINT)) AS s_pledged, count(pledged_usd) AS c_pledged,
        sum(CAST(backers_count AS HUGEINT)) AS s_backers, count(backers_count) AS c_backers,
        sum(CAST(campaign_duration_days AS HUGEINT)) AS s_days, count(campaign_duration_days) AS c_days,
        count(*) FILTER (WHERE is_staff_pick) AS n_pick
    FROM b GROUP BY goal_bucket, goal_bucket_label
)
SELECT goal_bucket, goal_bucket_label,
    CAST(n AS BIGINT) AS total_campaigns,
    CAST(n_success AS BIGINT) AS successful_campaigns,
    CAST((2 * 10000 * CAST(n_success AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 100 AS success_rate_pct,
    CASE WHEN c_goal > 0 THEN CAST(sign(s_goal) * ((2 * abs(s_goal) + c_goal) // (2 * c_goal)) AS DOUBLE) / 100 END AS avg_goal_usd,
    CASE WHEN c_pledged > 0 THEN CAST(sign(s_pledged) * ((2 * abs(s_pledged) + c_pledged) // (2 * c_pledged)) AS DOUBLE) / 100 END AS avg_pledged_usd,
    CASE WHEN c_backers > 0 THEN CAST(sign(s_backers) * ((2 * 10 * abs(s_backers) + c_backers) // (2 * c_backers)) AS DOUBLE) / 10 END AS avg_backers,
    CASE WHEN c_days > 0 THEN CAST(sign(s_days) * ((2 * 10 * abs(s_days) + c_days) // (2 * c_days)) AS DOUBLE) / 10 END AS avg_duration_days,
    CAST(n_pick AS BIGINT) AS staff_pick_count
FROM p
ORDER BY goal_bucket
