-- Lake rows: shards unioned by name, wanted columns, NaN as NULL, first row per id
-- (shard order, then row position; all NULL ids one id), plus the UTC launch date.
WITH tagged AS (
    SELECT *, 0 AS shard_ordinal, row_number() OVER () - 1 AS row_position FROM campaign_shard_0
    UNION ALL BY NAME
    SELECT *, 1 AS shard_ordinal, row_number() OVER () - 1 AS row_position FROM campaign_shard_1
),
kept AS (
    SELECT * FROM tagged
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY shard_ordinal, row_position) = 1
)
SELECT
    id, name, blurb, category, country, country_displayable_name, CAST(state AS BIGINT) AS state,
    CASE WHEN NOT isnan(goal) THEN goal END AS goal,
    CASE WHEN NOT isnan(pledged) THEN pledged END AS pledged,
    CASE WHEN NOT isnan(usd_pledged) THEN usd_pledged END AS usd_pledged,
    CASE WHEN NOT isnan(converted_pledged_amount) THEN CAST(converted_pledged_amount AS DOUBLE) END AS converted_pledged_amount,
    currency, CAST(backers_count AS BIGINT) AS backers_count, launched_at, deadline, created_at,
    staff_pick, spotlight,
    CASE WHEN NOT isnan(fx_rate) THEN fx_rate END AS fx_rate,
    CASE WHEN NOT isnan(static_usd_rate) THEN static_usd_rate END AS static_usd_rate,
    CASE WHEN NOT isnan(ratio) THEN ratio END AS ratio,
    language, slug,
    CASE WHEN launched_at BETWEEN -62135596800 AND 253402300799
         THEN DATE '1970-01-01' + CAST(floor(launched_at / 86400) AS INTEGER) END AS launched_date
FROM kept
