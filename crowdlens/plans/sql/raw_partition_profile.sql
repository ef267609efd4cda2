-- Rows, distinct categories and countries, and share of all rows per launch-month partition.
WITH m AS (
    SELECT launched_month, count(*) AS row_count,
           count(DISTINCT category) AS categories, count(DISTINCT country) AS countries
    FROM raw_campaigns GROUP BY launched_month
)
SELECT launched_month, CAST(row_count AS BIGINT) AS row_count, CAST(categories AS BIGINT) AS categories,
       CAST(countries AS BIGINT) AS countries,
       CAST((2 * 10000 * CAST(row_count AS HUGEINT) + sum(row_count) OVER ()) // (2 * sum(row_count) OVER ()) AS DOUBLE) / 100 AS share_pct
FROM m
