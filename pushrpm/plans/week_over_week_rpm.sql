-- Blended RPM per segment and day against the same weekday one week before (unrounded).
WITH seg AS (
    SELECT DISTINCT upper(rtrim(country)) AS country,
           upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS platform
    FROM segments
    WHERE country IS NOT NULL AND platform IS NOT NULL
),
r AS (
    SELECT date, upper(rtrim(country)) AS country,
           upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS platform,
           lower(rtrim(advertiser)) AS adv_key, rtrim(advertiser) AS name, receives, revenue
    FROM daily_rpc SEMI JOIN seg
      ON seg.country = upper(rtrim(daily_rpc.country))
     AND seg.platform = upper(substr(rtrim(daily_rpc.platform), 1, 1)) || lower(substr(rtrim(daily_rpc.platform), 2))
),
g AS (
    SELECT country, platform, date,
           coalesce(CAST(1000 * sum(revenue) AS DOUBLE) / nullif(CAST(sum(receives) AS DOUBLE), 0), 0) AS rpm
    FROM r GROUP BY ALL
)
SELECT g.country, g.platform, g.date, g.rpm, p.rpm AS prev_rpm, g.rpm - p.rpm AS change,
       (g.rpm - p.rpm) / nullif(p.rpm, 0) AS change_pct
FROM g LEFT JOIN g p
  ON p.country = g.country AND p.platform = g.platform AND p.date = g.date - INTERVAL 7 DAY
