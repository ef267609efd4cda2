-- Days from creation to launch per main_category (UTC midnights), and success of launches within
-- 30 days of creation against later ones; a missing lead joins neither cohort.
WITH l AS (
    SELECT main_category, is_successful,
        CAST(date_diff('day', CAST(timezone('UTC', created_at_ts) AS DATE), launched_date) AS BIGINT) AS lead_days
    FROM staged_campaigns
),
p AS (
    SELECT main_category, count(*) AS n, count(*) FILTER (WHERE is_successful) AS k,
        sum(CAST(lead_days AS HUGEINT)) AS s, count(lead_days) AS c,
        count(*) FILTER (WHERE lead_days < 0) AS after,
        count(*) FILTER (WHERE lead_days <= 30) AS n_q, count(*) FILTER (WHERE lead_days <= 30 AND is_successful) AS k_q,
        count(*) FILTER (WHERE lead_days > 30) AS n_s, count(*) FILTER (WHERE lead_days > 30 AND is_successful) AS k_s
    FROM l GROUP BY main_category
)
SELECT main_category, CAST(n AS BIGINT) AS total_campaigns,
    CAST((2 * 10000 * CAST(k AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 100 AS success_rate_pct,
    CASE WHEN c > 0 THEN CAST(sign(s) * ((2 * 10 * abs(s) + c) // (2 * c)) AS DOUBLE) / 10 END AS avg_lead_days,
    CAST(after AS BIGINT) AS created_after_launch,
    CASE WHEN n_q > 0 THEN CAST(n_q AS BIGINT) END AS quick_launch_campaigns,
    CASE WHEN n_q > 0 THEN CAST((2 * 10000 * CAST(k_q AS HUGEINT) + n_q) // (2 * n_q) AS DOUBLE) / 100 END AS quick_launch_success_rate_pct,
    CASE WHEN n_s > 0 THEN CAST(n_s AS BIGINT) END AS slow_launch_campaigns,
    CASE WHEN n_s > 0 THEN CAST((2 * 10000 * CAST(k_s AS HUGEINT) + n_s) // (2 * n_s) AS DOUBLE) / 100 END AS slow_launch_success_rate_pct
FROM p
