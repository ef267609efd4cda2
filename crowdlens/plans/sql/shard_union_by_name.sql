-- Every row of both shards by column name, with its shard ordinal and 0-based row position.
SELECT *, CAST(0 AS INTEGER) AS shard_ordinal, CAST(row_number() OVER () - 1 AS BIGINT) AS row_position FROM campaign_shard_0
UNION ALL BY NAME
SELECT *, CAST(1 AS INTEGER) AS shard_ordinal, CAST(row_number() OVER () - 1 AS BIGINT) AS row_position FROM campaign_shard_1
