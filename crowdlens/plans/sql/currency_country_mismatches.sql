-- (country, currency) pairs other than the country's most common currency, with their share.
WITH p AS (
    SELECT country_code, currency_code, count(*) AS n FROM staged_campaigns GROUP BY country_code, currency_code
),
u AS (
    SELECT *,
        first(currency_code) OVER (PARTITION BY country_code ORDER BY n DESC, currency_code ASC NULLS LAST
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS usual_currency,
        sum(n) OVER (PARTITION BY country_code) AS total
    FROM p
)
SELECT country_code, currency_code, CAST(n AS BIGINT) AS campaigns,
       CAST((2 * 10000 * CAST(n AS HUGEINT) + total) // (2 * total) AS DOUBLE) / 100 AS share_pct,
       usual_currency
FROM u
WHERE currency_code IS DISTINCT FROM usual_currency
