-- Feed rows that arrived after a strictly newer scrape of the same id, and by how much.
WITH f AS (
    SELECT id, scraped_at, CAST(row_number() OVER () - 1 AS BIGINT) AS arrival_position FROM campaign_updates
),
w AS (
    SELECT *, max(scraped_at) OVER (PARTITION BY id ORDER BY arrival_position
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM f
)
SELECT arrival_position, id, scraped_at, newest_before,
       CAST(floor((epoch_us(newest_before) - epoch_us(scraped_at)) / 1000000) AS BIGINT) AS behind_seconds
FROM w
WHERE newest_before > scraped_at
