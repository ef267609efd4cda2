-- Campaigns first seen in a final state, per UTC day of that scrape and state.
WITH firsts AS (
    SELECT id, state, scraped_at FROM campaign_updates
    WHERE state IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY scraped_at) = 1
)
SELECT CAST(timezone('UTC', scraped_at) AS DATE) AS scrape_date, CAST(state AS BIGINT) AS state,
       CAST(count(*) AS BIGINT) AS finished_campaigns
FROM firsts
GROUP BY ALL
