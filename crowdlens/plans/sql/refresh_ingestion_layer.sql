-- Row counts per ingestion stage: each shard, combined, after keep-first dedup, loaded.
SELECT 'shard_0' AS stage, CAST(count(*) AS BIGINT) AS row_count FROM campaign_shard_0
UNION ALL SELECT 'shard_1', count(*) FROM campaign_shard_1
UNION ALL SELECT 'combined', (SELECT count(*) FROM campaign_shard_0) + (SELECT count(*) FROM campaign_shard_1)
UNION ALL SELECT 'deduplicated', count(*) FROM ingested_campaigns
UNION ALL SELECT 'loaded', count(*) FROM raw_campaigns
