-- One row per merged advertiser over both tables.
WITH v AS (
    SELECT advertiser, date, 1 AS is_rate FROM daily_rpc WHERE advertiser IS NOT NULL
    UNION ALL SELECT advertiser, date, 0 FROM user_metrics WHERE advertiser IS NOT NULL
),
g AS (
    SELECT min(rtrim(advertiser)) AS advertiser, count(DISTINCT advertiser) AS spellings,
           count(*) FILTER (WHERE is_rate = 1) AS rate_rows,
           count(*) FILTER (WHERE is_rate = 0) AS activity_rows,
           min(date) AS first_date, max(date) AS last_date
    FROM v GROUP BY lower(rtrim(advertiser))
)
SELECT advertiser, CAST(spellings AS BIGINT) AS spellings, CAST(rate_rows AS BIGINT) AS rate_rows,
       CAST(activity_rows AS BIGINT) AS activity_rows, first_date, last_date, rate_rows > 0 AS priced
FROM g
