-- Per shard and column: the type found against the 23 declared source columns.
WITH found AS (
    SELECT 0 AS shard_ordinal, column_name, column_type FROM (DESCRIBE SELECT * FROM campaign_shard_0)
    UNION ALL
    SELECT 1, column_name, column_type FROM (DESCRIBE SELECT * FROM campaign_shard_1)
),
found_spark AS (
    SELECT shard_ordinal, column_name,
        CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                         WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(column_type) END AS found_type
    FROM found
),
-- The declared source columns and their types.
declared(column_name, declared_type) AS (
    VALUES ('id', 'bigint'), ('name', 'string'), ('blurb', 'string'), ('category', 'string'),
           ('country', 'string'), ('country_displayable_name', 'string'), ('state', 'bigint'),
           ('goal', 'double'), ('pledged', 'double'), ('usd_pledged', 'double'),
           ('converted_pledged_amount', 'bigint'), ('currency', 'string'), ('backers_count', 'bigint'),
           ('launched_at', 'bigint'), ('deadline', 'bigint'), ('created_at', 'bigint'),
           ('staff_pick', 'boolean'), ('spotlight', 'boolean'), ('fx_rate', 'double'),
           ('static_usd_rate', 'double'), ('ratio', 'double'), ('language', 'string'), ('slug', 'string')
),
declared_per_shard AS (
    SELECT 0 AS shard_ordinal, column_name, declared_type FROM declared
    UNION ALL
    SELECT 1, column_name, declared_type FROM declared
)
SELECT CAST(coalesce(f.shard_ordinal, d.shard_ordinal) AS INTEGER) AS shard_ordinal,
       coalesce(f.column_name, d.column_name) AS column_name,
       f.found_type, d.declared_type,
       CASE WHEN f.found_type IS NULL THEN 'missing'
            WHEN d.declared_type IS NULL THEN 'extra'
            WHEN f.found_type <> d.declared_type THEN 'drift'
            ELSE 'ok' END AS status
FROM found_spark f
FULL OUTER JOIN declared_per_shard d ON f.shard_ordinal = d.shard_ordinal AND f.column_name = d.column_name
