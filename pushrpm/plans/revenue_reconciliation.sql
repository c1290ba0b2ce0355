-- Revenue reported by the feed against clicks priced at the day's rate, per day, country and platform.
WITH f AS (
    SELECT date, upper(rtrim(country)) AS country, upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS platform,
           coalesce(sum(revenue), 0) AS reported
    FROM daily_rpc GROUP BY ALL
),
r AS (
    SELECT date, upper(rtrim(country)) AS c, upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS p, lower(rtrim(advertiser)) AS a, rpc
    FROM daily_rpc
),
a AS (
    SELECT u.date, upper(rtrim(u.country)) AS country,
           upper(substr(rtrim(u.platform), 1, 1)) || lower(substr(rtrim(u.platform), 2)) AS platform,
           coalesce(sum(u.clicks * r.rpc), 0) AS priced
    FROM user_metrics u LEFT JOIN r
      ON r.date = u.date AND r.c = upper(rtrim(u.country))
     AND r.p = upper(substr(rtrim(u.platform), 1, 1)) || lower(substr(rtrim(u.platform), 2))
     AND r.a = lower(rtrim(u.advertiser))
    GROUP BY ALL
)
SELECT coalesce(f.date, a.date) AS date,
       CASE WHEN f.date IS NOT NULL THEN f.country ELSE a.country END AS country,
       CASE WHEN f.date IS NOT NULL THEN f.platform ELSE a.platform END AS platform,
       CAST(coalesce(f.reported, 0) AS DECIMAL(38, 4)) AS reported,
       CAST(coalesce(a.priced, 0) AS DECIMAL(38, 4)) AS priced,
       CAST(coalesce(f.reported, 0) - coalesce(a.priced, 0) AS DECIMAL(38, 4)) AS gap
FROM f FULL OUTER JOIN a
  ON f.date = a.date AND f.country IS NOT DISTINCT FROM a.country
 AND f.platform IS NOT DISTINCT FROM a.platform
