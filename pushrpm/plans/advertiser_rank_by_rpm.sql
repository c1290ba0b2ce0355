-- Shown advertisers of the segment report ranked by RPM within segment and day, as_of 2025-10-15.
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
    WHERE date BETWEEN DATE '2025-10-06' AND DATE '2025-10-14'
),
g AS (
    SELECT country, platform, date, min(name) AS advertiser,
           coalesce(CAST(1000 * sum(revenue) AS DOUBLE) / nullif(CAST(sum(receives) AS DOUBLE), 0), 0) AS raw
    FROM r GROUP BY country, platform, date, adv_key
),
shown AS (
    SELECT country, platform, date, advertiser, round(raw * 100) / 100 AS rpm FROM g WHERE raw > 0
)
SELECT country, platform, date, advertiser, rpm,
       CAST(dense_rank() OVER (PARTITION BY country, platform, date ORDER BY rpm DESC) AS INTEGER) AS rpm_rank,
       CAST(count(*) OVER (PARTITION BY country, platform, date) AS BIGINT) AS advertisers
FROM shown
