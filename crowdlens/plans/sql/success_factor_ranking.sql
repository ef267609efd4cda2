-- How well each factor alone predicts the outcome of every fifth campaign from the others.
WITH levels AS (
    SELECT campaign_id % 5 = 0 AS held, CAST(is_successful AS INTEGER) AS won,
        unnest(['category', 'country', 'staff_pick', 'goal', 'duration']) AS factor,
        unnest([main_category, country_code, CAST(is_staff_pick AS VARCHAR),
            CASE WHEN goal_usd IS NULL THEN NULL WHEN goal_usd < 1000 THEN '1' WHEN goal_usd < 5000 THEN '2' WHEN goal_usd < 10000 THEN '3'
                 WHEN goal_usd < 25000 THEN '4' WHEN goal_usd < 50000 THEN '5' WHEN goal_usd < 100000 THEN '6' ELSE '7' END,
            CASE WHEN campaign_duration_days NOT BETWEEN 1 AND 120 OR campaign_duration_days IS NULL THEN NULL
                 WHEN campaign_duration_days <= 7 THEN '1' WHEN campaign_duration_days <= 14 THEN '2' WHEN campaign_duration_days <= 21 THEN '3'
                 WHEN campaign_duration_days <= 30 THEN '4' WHEN campaign_duration_days <= 45 THEN '5' WHEN campaign_duration_days <= 60 THEN '6' ELSE '7' END
        ]) AS level
    FROM staged_campaigns
),
overall AS (SELECT avg(CAST(is_successful AS INTEGER)) AS p FROM staged_campaigns WHERE campaign_id % 5 <> 0),
shares AS (SELECT factor, level, avg(won) AS p FROM levels WHERE NOT held GROUP BY factor, level),
errors AS (
    SELECT l.factor, avg((coalesce(s.p, o.p) - l.won) ** 2) AS error, avg((o.p - l.won) ** 2) AS base
    FROM levels l CROSS JOIN overall o LEFT JOIN shares s ON s.factor = l.factor AND s.level IS NOT DISTINCT FROM l.level
    WHERE l.held GROUP BY l.factor
)
SELECT factor, CAST(row_number() OVER (ORDER BY 1 - error / base DESC, factor) AS INTEGER) AS rank, error, 1 - error / base AS skill
FROM errors
