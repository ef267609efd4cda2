-- Mean, minimum and maximum length per duration band, overall and for successful campaigns.
WITH b AS (
    SELECT is_successful, campaign_duration_days AS d,
        CASE WHEN campaign_duration_days <= 7 THEN '1_1_to_7_days'
             WHEN campaign_duration_days <= 14 THEN '2_8_to_14_days'
             WHEN campaign_duration_days <= 21 THEN '3_15_to_21_days'
             WHEN campaign_duration_days <= 30 THEN '4_22_to_30_days'
             WHEN campaign_duration_days <= 45 THEN '5_31_to_45_days'
             WHEN campaign_duration_days <= 60 THEN '6_46_to_60_days'
             ELSE '7_over_60_days' END AS duration_bucket
    FROM staged_campaigns WHERE campaign_duration_days BETWEEN 1 AND 120
),
p AS (
    SELECT duration_bucket, count(*) AS n, sum(CAST(d AS HUGEINT)) AS s, count(d) AS c, min(d) AS lo, max(d) AS hi,
        sum(CAST(d AS HUGEINT)) FILTER (WHERE is_successful) AS s_ok, count(d) FILTER (WHERE is_successful) AS c_ok
    FROM b GROUP BY duration_bucket
)
SELECT duration_bucket, CAST(n AS BIGINT) AS total_campaigns,
    CAST(sign(s) * ((2 * 10 * abs(s) + c) // (2 * c)) AS DOUBLE) / 10 AS avg_duration_days,
    CAST(lo AS BIGINT) AS min_duration_days, CAST(hi AS BIGINT) AS max_duration_days,
    CASE WHEN c_ok > 0 THEN CAST(sign(s_ok) * ((2 * 10 * abs(s_ok) + c_ok) // (2 * c_ok)) AS DOUBLE) / 10 END AS avg_duration_successful_days
FROM p
