-- The raw table with the feed merged in: per id the newest scrape wins over the loaded row.
WITH feed AS (
    SELECT id, name, blurb, category, country, country_displayable_name, state,
        CASE WHEN NOT isnan(goal) THEN goal END AS goal,
        CASE WHEN NOT isnan(pledged) THEN pledged END AS pledged,
        CASE WHEN NOT isnan(usd_pledged) THEN usd_pledged END AS usd_pledged,
        converted_pledged_amount, currency, backers_count, launched_at, deadline, created_at,
        staff_pick, spotlight,
        CASE WHEN NOT isnan(fx_rate) THEN fx_rate END AS fx_rate,
        CASE WHEN NOT isnan(static_usd_rate) THEN static_usd_rate END AS static_usd_rate,
        CASE WHEN NOT isnan(ratio) THEN ratio END AS ratio,
        language, slug,
        CASE WHEN launched_at BETWEEN -62135596800 AND 253402300799
             THEN DATE '1970-01-01' + CAST(floor(launched_at / 86400) AS INTEGER) END AS launched_date,
        scraped_at AS last_scraped_at
    FROM campaign_updates
),
candidates AS (
    SELECT *, CAST(NULL AS TIMESTAMPTZ) AS last_scraped_at, 0 AS src FROM raw_campaigns
    UNION ALL BY NAME
    SELECT *, CAST(date_trunc('month', launched_date) AS DATE) AS launched_month, 1 AS src FROM feed
)
SELECT * EXCLUDE (src) FROM candidates
QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_scraped_at DESC NULLS LAST, src) = 1
