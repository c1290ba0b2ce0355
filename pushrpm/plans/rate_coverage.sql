-- Share of each day's and country's activity that a rate row prices.
WITH r AS (
    SELECT DISTINCT date, upper(rtrim(country)) AS c,
           upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS p,
           lower(rtrim(advertiser)) AS a, true AS priced
    FROM daily_rpc
),
u AS (
    SELECT date, upper(rtrim(country)) AS c,
           upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS p,
           lower(rtrim(advertiser)) AS a, receives
    FROM user_metrics
),
g AS (
    SELECT u.date, u.c AS country, count(*) AS rows, count(*) FILTER (WHERE r.priced) AS priced_rows,
           coalesce(sum(u.receives), 0) AS receives,
           coalesce(sum(u.receives) FILTER (WHERE r.priced), 0) AS priced_receives
    FROM u LEFT JOIN r ON r.date = u.date AND r.c = u.c AND r.p = u.p AND r.a = u.a
    GROUP BY u.date, u.c
)
SELECT date, country, CAST(rows AS BIGINT) AS rows, CAST(priced_rows AS BIGINT) AS priced_rows,
       CAST(receives AS BIGINT) AS receives, CAST(priced_receives AS BIGINT) AS priced_receives,
       CAST(priced_receives AS DOUBLE) / nullif(CAST(receives AS DOUBLE), 0) AS priced_share
FROM g
