-- Final success of live campaigns by the quarter of their time and of their goal reached when observed.
WITH seen AS (
    SELECT id, state, goal, pledged, launched_at, deadline, TIMESTAMPTZ '2023-07-01 00:00:00+00' AS observed_at, 0 AS src
    FROM raw_campaigns WHERE id IS NOT NULL
    UNION ALL
    SELECT id, state, goal, pledged, launched_at, deadline, scraped_at, 1 FROM campaign_updates
),
outcomes AS (
    SELECT id, state AS outcome FROM seen WHERE state IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY observed_at DESC, src DESC) = 1
),
pairs AS (
    SELECT DISTINCT id, outcome,
        CAST(1 + 4 * (epoch_us(observed_at) - launched_at * 1000000) // ((deadline - launched_at) * 1000000) AS INTEGER) AS elapsed_quarter,
        CASE WHEN pledged >= goal THEN 5 WHEN 4 * pledged >= 3 * goal THEN 4 WHEN 4 * pledged >= 2 * goal THEN 3
             WHEN 4 * pledged >= goal THEN 2 ELSE 1 END AS funded_quarter
    FROM seen JOIN outcomes USING (id)
    WHERE state = 2 AND goal > 0 AND pledged >= 0 AND NOT isnan(goal) AND NOT isnan(pledged)
      AND epoch_us(observed_at) >= launched_at * 1000000 AND epoch_us(observed_at) < deadline * 1000000
)
SELECT elapsed_quarter, funded_quarter, count(*) AS campaigns, count(*) FILTER (WHERE outcome = 1) AS successful_campaigns,
       CAST((2 * 10000 * CAST(count(*) FILTER (WHERE outcome = 1) AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS success_rate_pct
FROM pairs GROUP BY elapsed_quarter, funded_quarter
