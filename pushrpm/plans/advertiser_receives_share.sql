-- Each advertiser's share of its segment's daily receives.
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
    SELECT country, platform, date, min(name) AS advertiser, coalesce(sum(receives), 0) AS receives
    FROM r GROUP BY country, platform, date, adv_key
)
SELECT country, platform, date, advertiser, CAST(receives AS BIGINT) AS receives,
       CAST(receives AS DOUBLE)
         / nullif(CAST(sum(receives) OVER (PARTITION BY country, platform, date) AS DOUBLE), 0) AS share
FROM g
