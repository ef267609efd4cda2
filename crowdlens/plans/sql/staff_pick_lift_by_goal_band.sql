-- Staff-pick success lift within each USD goal band; empty cohorts are NULL.
WITH b AS (
    SELECT is_successful, is_staff_pick,
        CASE WHEN goal_usd < 1000 THEN '1_under_1k' WHEN goal_usd < 5000 THEN '2_1k_to_5k'
             WHEN goal_usd < 10000 THEN '3_5k_to_10k' WHEN goal_usd < 25000 THEN '4_10k_to_25k'
             WHEN goal_usd < 50000 THEN '5_25k_to_50k' WHEN goal_usd < 100000 THEN '6_50k_to_100k'
             ELSE '7_over_100k' END AS goal_bucket,
        CASE WHEN goal_usd < 1000 THEN 'Under $1k' WHEN goal_usd < 5000 THEN '$1k – $5k'
             WHEN goal_usd < 10000 THEN '$5k – $10k' WHEN goal_usd < 25000 THEN '$10k – $25k'
             WHEN goal_usd < 50000 THEN '$25k – $50k' WHEN goal_usd < 100000 THEN '$50k – $100k'
             ELSE 'Over $100k' END AS goal_bucket_label
    FROM staged_campaigns WHERE goal_usd IS NOT NULL
),
p AS (
    SELECT goal_bucket, goal_bucket_label, count(*) AS n,
        count(*) FILTER (WHERE is_staff_pick) AS n_a, count(*) FILTER (WHERE is_staff_pick AND is_successful) AS k_a,
        count(*) FILTER (WHERE NOT is_staff_pick) AS n_b, count(*) FILTER (WHERE NOT is_staff_pick AND is_successful) AS k_b
    FROM b GROUP BY goal_bucket, goal_bucket_label
),
m AS (
    SELECT goal_bucket, goal_bucket_label, CAST(n AS BIGINT) AS total_campaigns,
        CASE WHEN n_a > 0 THEN CAST(n_a AS BIGINT) END AS staff_pick_campaigns,
        CASE WHEN n_a > 0 THEN CAST((2 * 10000 * CAST(k_a AS HUGEINT) + n_a) // (2 * n_a) AS DOUBLE) / 100 END AS staff_pick_success_rate_pct,
        CASE WHEN n_b > 0 THEN CAST(n_b AS BIGINT) END AS non_pick_campaigns,
        CASE WHEN n_b > 0 THEN CAST((2 * 10000 * CAST(k_b AS HUGEINT) + n_b) // (2 * n_b) AS DOUBLE) / 100 END AS non_pick_success_rate_pct
    FROM p
)
SELECT *, round((staff_pick_success_rate_pct - non_pick_success_rate_pct) * 100) / 100 + 0.0 AS success_rate_lift_pct
FROM m
