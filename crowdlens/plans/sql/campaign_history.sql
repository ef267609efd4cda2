-- Every version of each campaign: a new one begins where an observation differs from the one before it.
WITH feed AS (
    SELECT DISTINCT id, name, blurb, category, country, country_displayable_name, state,
        CASE WHEN NOT isnan(goal) THEN goal END AS goal,
        CASE WHEN NOT isnan(pledged) THEN pledged END AS pledged,
        CASE WHEN NOT isnan(usd_pledged) THEN usd_pledged END AS usd_pledged,
        converted_pledged_amount, currency, backers_count, launched_at, deadline, created_at,
        staff_pick, spotlight,
        CASE WHEN NOT isnan(fx_rate) THEN fx_rate END AS fx_rate,
        CASE WHEN NOT isnan(static_usd_rate) THEN static_usd_rate END AS static_usd_rate,
        CASE WHEN NOT isnan(ratio) THEN ratio END AS ratio,
        language, slug, scraped_at AS valid_from, 1 AS src
    FROM campaign_updates
),
observed AS (
    SELECT * FROM feed
    UNION ALL BY NAME
    SELECT * EXCLUDE (launched_date, launched_month), TIMESTAMPTZ '2023-07-01 00:00:00+00' AS valid_from, 0 AS src
    FROM raw_campaigns WHERE id IS NOT NULL
),
valued AS (
    SELECT *, row(name, blurb, category, country, country_displayable_name, state, goal, pledged, usd_pledged,
        converted_pledged_amount, currency, backers_count, launched_at, deadline, created_at, staff_pick, spotlight,
        fx_rate, static_usd_rate, ratio, language, slug) AS version
    FROM observed
),
placed AS (
    SELECT *, lag(version) OVER t AS before, row_number() OVER t AS place
    FROM valued WINDOW t AS (PARTITION BY id ORDER BY valid_from, src)
)
SELECT * EXCLUDE (version, before, place, src), lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from, src) AS valid_to
FROM placed WHERE place = 1 OR version IS DISTINCT FROM before
