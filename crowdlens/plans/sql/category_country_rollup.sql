-- Success counts per (category, country), per category, per country and overall.
WITH g AS (
    SELECT CASE grouping(main_category, country_code) WHEN 0 THEN 'category_country' WHEN 1 THEN 'category'
                WHEN 2 THEN 'country' ELSE 'total' END AS level,
           main_category, country_code, count(*) AS n, count(*) FILTER (WHERE is_successful) AS k
    FROM staged_campaigns
    GROUP BY CUBE (main_category, country_code)
)
SELECT level, main_category, country_code, CAST(n AS BIGINT) AS total_campaigns, CAST(k AS BIGINT) AS successful_campaigns,
       CAST((2 * 10000 * CAST(k AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 100 AS success_rate_pct
FROM g
