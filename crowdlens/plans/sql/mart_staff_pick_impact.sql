-- Staff-picked against other campaigns per main_category; rows with a NULL flag join neither
-- cohort; lifts subtract the rounded cohort values.
WITH p AS (
    SELECT main_category,
        count(*) FILTER (WHERE is_staff_pick) AS n_a,
        count(*) FILTER (WHERE is_staff_pick AND is_successful) AS k_a,
        sum(CAST(round(funding_ratio * 10000) AS HUGEINT)) FILTER (WHERE is_staff_pick) AS sr_a,
        count(funding_ratio) FILTER (WHERE is_staff_pick) AS cr_a,
        sum(CAST(backers_count AS HUGEINT)) FILTER (WHERE is_staff_pick) AS sb_a,
        count(backers_count) FILTER (WHERE is_staff_pick) AS cb_a,
        sum(CAST(round(pledged_usd * 100) AS HUGEINT)) FILTER (WHERE is_staff_pick) AS sp_a,
        count(pledged_usd) FILTER (WHERE is_staff_pick) AS cp_a,
        count(*) FILTER (WHERE NOT is_staff_pick) AS n_b,
        count(*) FILTER (WHERE NOT is_staff_pick AND is_successful) AS k_b,
        sum(CAST(round(funding_ratio * 10000) AS HUGEINT)) FILTER (WHERE NOT is_staff_pick) AS sr_b,
        count(funding_ratio) FILTER (WHERE NOT is_staff_pick) AS cr_b,
        sum(CAST(backers_count AS HUGEINT)) FILTER (WHERE NOT is_staff_pick) AS sb_b,
        count(backers_count) FILTER (WHERE NOT is_staff_pick) AS cb_b,
        sum(CAST(round(pledged_usd * 100) AS HUGEINT)) FILTER (WHERE NOT is_staff_pick) AS sp_b,
        count(pledged_usd) FILTER (WHERE NOT is_staff_pick) AS cp_b
    FROM staged_campaigns
    GROUP BY main_category
),
m AS (
    SELECT main_category,
        CASE WHEN n_a > 0 THEN CAST(n_a AS BIGINT) END AS staff_pick_campaigns,
        CASE WHEN n_a > 0 THEN CAST((2 * 10000 * CAST(k_a AS HUGEINT) + n_a) // (2 * n_a) AS DOUBLE) / 100 END AS staff_pick_success_rate_pct,
        CASE WHEN cr_a > 0 THEN CAST(sign(sr_a) * ((2 * abs(sr_a) + cr_a) // (2 * cr_a)) AS DOUBLE) / 10000 END AS staff_pick_avg_funding_ratio,
        CASE WHEN cb_a > 0 THEN CAST(sign(sb_a) * ((2 * 10 * abs(sb_a) + cb_a) // (2 * cb_a)) AS DOUBLE) / 10 END AS staff_pick_avg_backers,
        CASE WHEN cp_a > 0 THEN CAST(sign(sp_a) * ((2 * abs(sp_a) + cp_a) // (2 * cp_a)) AS DOUBLE) / 100 END AS staff_pick_avg_pledged_usd,
        CASE WHEN n_b > 0 THEN CAST(n_b AS BIGINT) END AS non_pick_campaigns,
        CASE WHEN n_b > 0 THEN CAST((2 * 10000 * CAST(k_b AS HUGEINT) + n_b) // (2 * n_b) AS DOUBLE) / 100 END AS non_pick_success_rate_pct,
        CASE WHEN cr_b > 0 THEN CAST(sign(sr_b) * ((2 * abs(sr_b) + cr_b) // (2 * cr_b)) AS DOUBLE) / 10000 END AS non_pick_avg_funding_ratio,
        CASE WHEN cb_b > 0 THEN CAST(sign(sb_b) * ((2 * 10 * abs(sb_b) + cb_b) // (2 * cb_b)) AS DOUBLE) / 10 END AS non_pick_avg_backers,
        CASE WHEN cp_b > 0 THEN CAST(sign(sp_b) * ((2 * abs(sp_b) + cp_b) // (2 * cp_b)) AS DOUBLE) / 100 END AS non_pick_avg_pledged_usd
    FROM p
)
SELECT *,
    round((staff_pick_success_rate_pct - non_pick_success_rate_pct) * 100) / 100 + 0.0 AS success_rate_lift_pct,
    round((staff_pick_avg_backers - non_pick_avg_backers) * 10) / 10 + 0.0 AS backer_lift
FROM m
ORDER BY success_rate_lift_pct DESC NULLS LAST, main_category NULLS LAST
