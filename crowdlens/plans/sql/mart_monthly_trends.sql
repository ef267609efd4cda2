-- Monthly series by UTC launch year and month; months without campaigns are absent.
WITH p AS (
    SELECT launch_year, launch_month,
        count(*) AS n,
        count(*) FILTER (WHERE is_successful) AS n_success,
        sum(CAST(round(pledged_usd * 100) AS HUGEINT)) AS s_pledged, count(pledged_usd) AS c_pledged,
        sum(CAST(round(goal_usd * 100) AS HUGEINT)) AS s_goal, count(goal_usd) AS c_goal,
        sum(CAST(backers_count AS HUGEINT)) AS s_backers, count(backers_count) AS c_backers,
        count(*) FILTER (WHERE is_staff_pick) AS n_pick
    FROM staged_campaigns
    WHERE launch_year IS NOT NULL AND launch_month IS NOT NULL
    GROUP BY launch_year, launch_month
)
SELECT launch_year, launch_month,
    make_date(CAST(launch_year AS INTEGER), CAST(launch_month AS INTEGER), 1) AS month_start,
    CAST(n AS BIGINT) AS total_campaigns,
    CAST(n_success AS BIGINT) AS successful_campaigns,
    CAST((2 * 10000 * CAST(n_success AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 100 AS success_rate_pct,
    CAST(s_pledged AS DOUBLE) / 100 AS total_pledged_usd,
    CASE WHEN c_pledged > 0 THEN CAST(sign(s_pledged) * ((2 * abs(s_pledged) + c_pledged) // (2 * c_pledged)) AS DOUBLE) / 100 END AS avg_pledged_usd,
    CASE WHEN c_goal > 0 THEN CAST(sign(s_goal) * ((2 * abs(s_goal) + c_goal) // (2 * c_goal)) AS DOUBLE) / 100 END AS avg_goal_usd,
    CASE WHEN c_backers > 0 THEN CAST(sign(s_backers) * ((2 * 10 * abs(s_backers) + c_backers) // (2 * c_backers)) AS DOUBLE) / 10 END AS avg_backers,
    CAST(n_pick AS BIGINT) AS staff_picks
FROM p
ORDER BY launch_year, launch_month
