-- Country codes shown under two or more distinct non-NULL names.
WITH p AS (
    SELECT country_code, country_name, count(*) AS n FROM staged_campaigns
    WHERE country_code IS NOT NULL GROUP BY country_code, country_name
)
SELECT country_code, list_sort(list(country_name) FILTER (WHERE country_name IS NOT NULL)) AS names,
       CAST(count(country_name) AS BIGINT) AS name_count, CAST(sum(n) AS BIGINT) AS total_campaigns
FROM p
GROUP BY country_code
HAVING count(country_name) >= 2
