-- Per currency: observed USD per local unit against the mean staged rates, from exact grid sums.
WITH p AS (
    SELECT currency_code, count(*) AS campaigns,
        sum(CAST(round(pledged_usd * 100) AS HUGEINT)) AS s_usd,
        sum(CAST(round(pledged_local * 100) AS HUGEINT)) AS s_local,
        sum(CAST(round(fx_rate * 1000000) AS HUGEINT)) AS s_fx, count(fx_rate) AS c_fx,
        sum(CAST(round(static_usd_rate * 1000000) AS HUGEINT)) AS s_static, count(static_usd_rate) AS c_static
    FROM staged_campaigns
    WHERE pledged_local > 0 AND pledged_usd IS NOT NULL AND fx_rate > 0
    GROUP BY currency_code
),
m AS (
    SELECT currency_code, CAST(campaigns AS BIGINT) AS campaigns,
        CAST(s_usd AS DOUBLE) / CAST(s_local AS DOUBLE) AS usd_per_unit,
        CAST(s_fx AS DOUBLE) / c_fx / 1000000.0 AS avg_fx_rate,
        CASE WHEN c_static > 0 THEN CAST(s_static AS DOUBLE) / CAST(c_static AS DOUBLE) END / 1000000.0 AS avg_static_usd_rate
    FROM p
)
SELECT *, abs(avg_fx_rate - usd_per_unit) <= abs(1.0 / avg_fx_rate - usd_per_unit) AS fx_is_usd_per_unit FROM m
