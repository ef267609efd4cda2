-- Success measures per (main_category, launch_year).
WITH p AS (
    SELECT main_category, launch_year, count(*) AS n, count(*) FILTER (WHERE is_successful) AS k,
        sum(CAST(round(goal_usd * 100) AS HUGEINT)) AS s_goal, count(goal_usd) AS c_goal,
        sum(CAST(round(pledged_usd * 100) AS HUGEINT)) AS s_pledged, count(pledged_usd) AS c_pledged,
        count(*) FILTER (WHERE is_staff_pick) AS n_pick
    FROM staged_campaigns WHERE launch_year IS NOT NULL
    GROUP BY main_category, launch_year
)
SELECT main_category, launch_year, CAST(n AS BIGINT) AS total_campaigns, CAST(k AS BIGINT) AS successful_campaigns,
    CAST((2 * 10000 * CAST(k AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 100 AS success_rate_pct,
    CASE WHEN c_goal > 0 THEN CAST(sign(s_goal) * ((2 * abs(s_goal) + c_goal) // (2 * c_goal)) AS DOUBLE) / 100 END AS avg_goal_usd,
    CASE WHEN c_pledged > 0 THEN CAST(sign(s_pledged) * ((2 * abs(s_pledged) + c_pledged) // (2 * c_pledged)) AS DOUBLE) / 100 END AS avg_pledged_usd,
    CAST(s_pledged AS DOUBLE) / 100 AS total_pledged_usd,
    CAST(n_pick AS BIGINT) AS staff_pick_count
FROM p
