-- Raw rows per reason staging keeps or drops them; the first reason that applies wins.
SELECT reason, CAST(count(*) AS BIGINT) AS row_count
FROM (
    SELECT CASE WHEN id IS NULL THEN 'null_id'
                WHEN state IS NULL THEN 'null_state'
                WHEN state NOT IN (0, 1) THEN 'state_' || CAST(state AS VARCHAR)
                ELSE 'kept' END AS reason
    FROM raw_campaigns
)
GROUP BY reason
