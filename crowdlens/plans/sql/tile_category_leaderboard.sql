-- Success rate per main_category from summed counts.
SELECT main_category, CAST(count(*) AS BIGINT) AS total_campaigns,
       CAST(count(*) FILTER (WHERE is_successful) AS BIGINT) AS successful_campaigns,
       CAST((2 * 10000 * CAST(count(*) FILTER (WHERE is_successful) AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS success_rate_pct
FROM staged_campaigns
GROUP BY main_category
