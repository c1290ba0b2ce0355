-- Column names of the advertisers in the wide series for as_of 2025-10-15.
WITH RECURSIVE seg AS (
    SELECT DISTINCT upper(rtrim(country)) AS country,
           upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS platform
    FROM segments
),
r AS (
    SELECT date, upper(rtrim(country)) AS country,
           upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS platform,
           lower(rtrim(advertiser)) AS advertiser, rtrim(advertiser) AS name, receives, revenue
    FROM daily_rpc
    WHERE date BETWEEN DATE '2025-10-06' AND DATE '2025-10-14'
),
days AS (
    SELECT advertiser, min(name) AS name, sum(receives) > 0 AND sum(revenue) > 0
           OR sum(receives) < 0 AND sum(revenue) < 0 AS shown
    FROM r SEMI JOIN seg USING (country, platform) GROUP BY country, platform, date, advertiser
),
names AS (
    SELECT advertiser, CASE WHEN advertiser IS NULL THEN '(none)' WHEN advertiser = '' THEN '(empty)'
                            ELSE min(name) END AS label
    FROM days GROUP BY advertiser HAVING bool_or(shown)
),
tries AS (
    SELECT advertiser, label, 0 AS n FROM names
    UNION ALL
    SELECT advertiser, label || ' (advertiser)', n + 1 FROM tries
    WHERE n = 0 AND lower(label) IN ('country', 'platform', 'date', 'total', 'blended')
       OR lower(label) IN (SELECT o.advertiser FROM names o WHERE o.advertiser IS DISTINCT FROM tries.advertiser)
)
SELECT advertiser, arg_max(label, n) AS label FROM tries GROUP BY advertiser
