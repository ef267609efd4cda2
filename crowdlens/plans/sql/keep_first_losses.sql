-- Ids whose first row (shard, then row position) is unfinished while a later row is finished.
WITH t AS (
    SELECT id, state, 0 AS shard_ordinal, row_number() OVER () - 1 AS row_position FROM campaign_shard_0
    UNION ALL
    SELECT id, state, 1 AS shard_ordinal, row_number() OVER () - 1 AS row_position FROM campaign_shard_1
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY shard_ordinal, row_position) AS pos,
           row_number() OVER (PARTITION BY id, state IN (0, 1) ORDER BY shard_ordinal, row_position) AS fpos
    FROM t WHERE id IS NOT NULL
)
SELECT id,
       CAST(max(state) FILTER (WHERE pos = 1) AS BIGINT) AS kept_state,
       CAST(max(state) FILTER (WHERE state IN (0, 1) AND fpos = 1) AS BIGINT) AS final_state,
       CAST(count(*) FILTER (WHERE state IN (0, 1)) AS BIGINT) AS final_copies
FROM r
GROUP BY id
HAVING coalesce(bool_or(pos = 1 AND state IN (0, 1)), false) = false
   AND count(*) FILTER (WHERE state IN (0, 1)) > 0
