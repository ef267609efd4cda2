-- Ids (NULL as one id) with two or more shard rows: copies, shards, distinct versions over the
-- 22 declared columns both shards carry, and the state of the row keep-first keeps.
WITH t AS (
    SELECT *, 0 AS shard_ordinal, row_number() OVER () - 1 AS row_position FROM campaign_shard_0
    UNION ALL BY NAME
    SELECT *, 1 AS shard_ordinal, row_number() OVER () - 1 AS row_position FROM campaign_shard_1
)
SELECT id, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT shard_ordinal) AS INTEGER) AS shards,
    CAST(count(DISTINCT row(name, blurb, category, country, country_displayable_name, state, goal, pledged,
        usd_pledged, converted_pledged_amount, currency, backers_count, launched_at, deadline, created_at,
        staff_pick, spotlight, fx_rate, static_usd_rate, language, slug)) AS BIGINT) AS distinct_versions,
    CAST(first(state ORDER BY shard_ordinal, row_position) AS BIGINT) AS kept_state
FROM t
GROUP BY id
HAVING count(*) >= 2
