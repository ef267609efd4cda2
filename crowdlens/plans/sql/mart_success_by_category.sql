-- Success, funding and staff-pick measures per (main_category, sub_category).
-- Means and sums work on whole grid units (cents, 0.0001) and round half away from zero once.
WITH p AS (
    SELECT
        main_category, sub_category,
        count(*) AS n,
        count(*) FILTER (WHERE is_successful) AS n_success,
        count(*) FILTER (WHERE NOT is_successful) AS n_failed,
        sum(CAST(round(pledged_usd * 100) AS HUGEINT)) AS s_pledged, count(pledged_usd) AS c_pledged,
        sum(CAST(round(goal_usd * 100) AS HUGEINT)) AS s_goal, count(goal_usd) AS c_goal,
        sum(CAST(round(funding_ratio * 10000) AS HUGEINT)) AS s_ratio, count(funding_ratio) AS c_ratio,
        count(*) FILTER (WHERE is_staff_pick) AS n_pick,
        count(*) FILTER (WHERE NOT is_staff_pick) AS n_nonpick,
        count(*) FILTER (WHERE is_staff_pick AND is_successful) AS n_pick_success,
        count(*) FILTER (WHERE NOT is_staff_pick AND is_successful) AS n_nonpick_success,
        sum(CAST(backers_count AS HUGEINT)) AS s_backers, count(backers_count) AS c_backers,
        sum(CAST(campaign_duration_days AS HUGEINT)) AS s_days, count(campaign_duration_days) AS c_days
    FROM staged_campaigns
    GROUP BY main_category, sub_category
)
SELECT
    main_category, sub_category,
    CAST(n AS BIGINT) AS total_campaigns,
    CAST(n_success AS BIGINT) AS successful_campaigns,
    CAST(n_failed AS BIGINT) AS failed_campaigns,
    CAST((2 * 10000 * CAST(n_success AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 100 AS success_rate_pct,
    CASE WHEN c_pledged > 0 THEN CAST(sign(s_pledged) * ((2 * abs(s_pledged) + c_pledged) // (2 * c_pledged)) AS DOUBLE) / 100 END AS avg_pledged_usd,
    CASE WHEN c_goal > 0 THEN CAST(sign(s_goal) * ((2 * abs(s_goal) + c_goal) // (2 * c_goal)) AS DOUBLE) / 100 END AS avg_goal_usd,
    CASE WHEN c_ratio > 0 THEN CAST(sign(s_ratio) * ((2 * abs(s_ratio) + c_ratio) // (2 * c_ratio)) AS DOUBLE) / 10000 END AS avg_funding_ratio,
    CAST(s_pledged AS DOUBLE) / 100 AS total_pledged_usd,
    CAST(n_pick AS BIGINT) AS staff_pick_count,
    CAST((2 * 10000 * CAST(n_pick AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 100 AS staff_pick_rate_pct,
    CASE WHEN c_backers > 0 THEN CAST(sign(s_backers) * ((2 * 10 * abs(s_backers) + c_backers) // (2 * c_backers)) AS DOUBLE) / 10 END AS avg_backers,
    CAST(s_backers AS BIGINT) AS total_backers,
    CASE WHEN c_days > 0 THEN CAST(sign(s_days) * ((2 * 10 * abs(s_days) + c_days) // (2 * c_days)) AS DOUBLE) / 10 END AS avg_duration_days,
    CASE WHEN n_pick > 0 THEN CAST((2 * 10000 * CAST(n_pick_success AS HUGEINT) + n_pick) // (2 * n_pick) AS DOUBLE) / 100 END AS staff_pick_success_rate_pct,
    CASE WHEN n_nonpick > 0 THEN CAST((2 * 10000 * CAST(n_nonpick_success AS HUGEINT) + n_nonpick) // (2 * n_nonpick) AS DOUBLE) / 100 END AS non_staff_pick_success_rate_pct
FROM p
ORDER BY total_campaigns DESC, main_category NULLS LAST, sub_category NULLS LAST
