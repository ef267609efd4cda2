-- Finished campaigns whose outcome disagrees with whether the goal was met.
SELECT campaign_id,
       CASE WHEN NOT is_successful THEN 'failed_but_funded' ELSE 'successful_but_short' END AS kind,
       main_category, country_code, funding_ratio
FROM staged_campaigns
WHERE funding_ratio IS NOT NULL AND is_successful <> is_overfunded
