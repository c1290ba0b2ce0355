-- Days inside each rate key's span with no rate row, and the activity they leave unpriced.
WITH r AS (
    SELECT date, upper(rtrim(country)) AS country, upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS platform,
           lower(rtrim(advertiser)) AS adv_key, rtrim(advertiser) AS name
    FROM daily_rpc
    WHERE date IS NOT NULL AND country IS NOT NULL AND platform IS NOT NULL AND advertiser IS NOT NULL
),
span AS (
    SELECT country, platform, adv_key, min(name) AS advertiser, min(date) AS lo, max(date) AS hi
    FROM r GROUP BY ALL
),
days AS (
    SELECT country, platform, adv_key, advertiser,
           CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date
    FROM span
),
gaps AS (
    SELECT * FROM days d
    WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.country = d.country AND r.platform = d.platform
                                        AND r.adv_key = d.adv_key AND r.date = d.date)
),
u AS (
    SELECT date, upper(rtrim(country)) AS country, upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS platform,
           lower(rtrim(advertiser)) AS adv_key, count(*) AS n, sum(receives) AS receives
    FROM user_metrics GROUP BY ALL
)
SELECT g.country, g.platform, g.advertiser, g.date, CAST(coalesce(u.n, 0) AS BIGINT) AS activity_rows,
       CAST(coalesce(u.receives, 0) AS BIGINT) AS receives
FROM gaps g LEFT JOIN u
  ON u.country = g.country AND u.platform = g.platform AND u.adv_key = g.adv_key AND u.date = g.date
