-- Each change of state per id: the shard row (observed 2023-07-01 00:00 UTC) first, then
-- distinct scrapes in time order; NULL compares as a value.
WITH obs AS (
    SELECT id, state, TIMESTAMPTZ '2023-07-01 00:00:00+00' AS observed_at, 0 AS src
    FROM ingested_campaigns WHERE id IS NOT NULL
    UNION ALL
    SELECT id, any_value(state), scraped_at, 1 FROM campaign_updates GROUP BY id, scraped_at
),
w AS (
    SELECT *, lag(state) OVER (PARTITION BY id ORDER BY observed_at, src) AS prev,
           row_number() OVER (PARTITION BY id ORDER BY observed_at, src) AS pos
    FROM obs
),
c AS (SELECT * FROM w WHERE pos > 1 AND state IS DISTINCT FROM prev)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY observed_at, src) AS INTEGER) AS seq,
       CAST(prev AS BIGINT) AS from_state, CAST(state AS BIGINT) AS to_state, observed_at AS changed_at
FROM c
