-- Country summary per (country_code, country_name) with at least 10 rows, and the most
-- common main_category of the code over all its names (ties: smallest, NULL last).
WITH p AS (
    SELECT
        country_code, country_name,
        count(*) AS n,
        count(*) FILTER (WHERE is_successful) AS n_success,
        sum(CAST(round(goal_usd * 100) AS HUGEINT)) AS s_goal, count(goal_usd) AS c_goal,
        sum(CAST(round(pledged_usd * 100) AS HUGEINT)) AS s_pledged, count(pledged_usd) AS c_pledged,
        sum(CAST(round((pledged_usd - goal_usd) * 100) AS HUGEINT)) AS s_gap, count(pledged_usd - goal_usd) AS c_gap,
        sum(CAST(round(funding_ratio * 10000) AS HUGEINT)) AS s_ratio, count(funding_ratio) AS c_ratio,
        sum(CAST(backers_count AS HUGEINT)) AS s_backers, count(backers_count) AS c_backers,
        count(*) FILTER (WHERE is_staff_pick) AS n_pick
    FROM staged_campaigns
    GROUP BY country_code, country_name
),
cat AS (
    SELECT country_code, main_category, count(*) AS n
    FROM staged_campaigns
    GROUP BY country_code, main_category
),
top AS (
    SELECT country_code, main_category AS top_category
    FROM cat
    QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY n DESC, main_category ASC NULLS LAST) = 1
)
SELECT
    p.country_code, p.country_name,
    CAST(n AS BIGINT) AS total_campaigns,
    CAST(n_success AS BIGINT) AS successful_campaigns,
    CAST((2 * 10000 * CAST(n_success AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 100 AS success_rate_pct,
    CASE WHEN c_goal > 0 THEN CAST(sign(s_goal) * ((2 * abs(s_goal) + c_goal) // (2 * c_goal)) AS DOUBLE) / 100 END AS avg_goal_usd,
    CASE WHEN c_pledged > 0 THEN CAST(sign(s_pledged) * ((2 * abs(s_pledged) + c_pledged) // (2 * c_pledged)) AS DOUBLE) / 100 END AS avg_pledged_usd,
    CAST(s_pledged AS DOUBLE) / 100 AS total_pledged_usd,
    CASE WHEN c_gap > 0 THEN CAST(sign(s_gap) * ((2 * abs(s_gap) + c_gap) // (2 * c_gap)) AS DOUBLE) / 100 END AS avg_pledged_minus_goal_usd,
    CASE WHEN c_ratio > 0 THEN CAST(sign(s_ratio) * ((2 * abs(s_ratio) + c_ratio) // (2 * c_ratio)) AS DOUBLE) / 10000 END AS avg_funding_ratio,
    CASE WHEN c_backers > 0 THEN CAST(sign(s_backers) * ((2 * 10 * abs(s_backers) + c_backers) // (2 * c_backers)) AS DOUBLE) / 10 END AS avg_backers,
    CAST(s_backers AS BIGINT) AS total_backers,
    CAST(n_pick AS BIGINT) AS staff_pick_count,
    top.top_category
FROM p LEFT JOIN top ON p.country_code = top.country_code
WHERE n >= 10
