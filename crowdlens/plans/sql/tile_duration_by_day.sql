-- Success rate per campaign length in days, 1 to 120.
SELECT campaign_duration_days, CAST(count(*) AS BIGINT) AS total_campaigns,
       CAST(count(*) FILTER (WHERE is_successful) AS BIGINT) AS successful_campaigns,
       CAST((2 * 10000 * CAST(count(*) FILTER (WHERE is_successful) AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS success_rate_pct
FROM staged_campaigns
WHERE campaign_duration_days BETWEEN 1 AND 120
GROUP BY campaign_duration_days
