-- The first row per id by (shard_ordinal, row_position); all NULL ids count as one id.
SELECT * FROM (
    SELECT *, CAST(0 AS INTEGER) AS shard_ordinal, CAST(row_number() OVER () - 1 AS BIGINT) AS row_position FROM campaign_shard_0
    UNION ALL BY NAME
    SELECT *, CAST(1 AS INTEGER) AS shard_ordinal, CAST(row_number() OVER () - 1 AS BIGINT) AS row_position FROM campaign_shard_1
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY shard_ordinal, row_position) = 1
