-- The raw table: lake rows conformed to the declared types, plus the month partition.
SELECT
    id, name, blurb, category, country, country_displayable_name, state, goal, pledged, usd_pledged,
    TRY_CAST(round(converted_pledged_amount) AS BIGINT) AS converted_pledged_amount,
    currency, backers_count, launched_at, deadline, created_at, staff_pick, spotlight,
    fx_rate, static_usd_rate, ratio, language, slug, launched_date,
    CAST(date_trunc('month', launched_date) AS DATE) AS launched_month
FROM ingested_campaigns
