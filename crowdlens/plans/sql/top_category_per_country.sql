-- Most common main_category per country_code over all names; ties to the smallest, NULL last.
WITH c AS (
    SELECT country_code, main_category, count(*) AS n FROM staged_campaigns GROUP BY country_code, main_category
)
SELECT country_code, main_category AS top_category, CAST(n AS BIGINT) AS category_campaigns,
       CAST(sum(n) OVER (PARTITION BY country_code) AS BIGINT) AS total_campaigns
FROM c
QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY n DESC, main_category ASC NULLS LAST) = 1
