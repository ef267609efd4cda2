-- Volume, success rate and exact mean pledge per calendar month of launch, pooled over years.
WITH p AS (
    SELECT launch_month, count(*) AS n, count(*) FILTER (WHERE is_successful) AS k,
           sum(CAST(round(pledged_usd * 100) AS HUGEINT)) AS s, count(pledged_usd) AS c
    FROM staged_campaigns WHERE launch_month IS NOT NULL GROUP BY launch_month
)
SELECT launch_month, CAST(n AS BIGINT) AS total_campaigns, CAST(k AS BIGINT) AS successful_campaigns,
       CAST((2 * 10000 * CAST(k AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 100 AS success_rate_pct,
       CASE WHEN c > 0 THEN CAST(sign(s) * ((2 * abs(s) + c) // (2 * c)) AS DOUBLE) / 100 END AS avg_pledged_usd
FROM p
