-- Weekly receives, revenue and blended RPM per report segment; weeks start on Monday.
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
    SELECT country, platform, CAST(date_trunc('week', date) AS DATE) AS week_start,
           sum(receives) AS receives, sum(revenue) AS revenue
    FROM r GROUP BY ALL
)
SELECT country, platform, week_start, CAST(receives AS BIGINT) AS receives, revenue,
       round(coalesce(CAST(1000 * revenue AS DOUBLE) / nullif(CAST(receives AS DOUBLE), 0), 0) * 100) / 100 AS rpm
FROM g
