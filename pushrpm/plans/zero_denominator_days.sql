-- Advertiser days with revenue but no receives.
WITH g AS (
    SELECT date, upper(rtrim(country)) AS country,
           upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS platform,
           min(rtrim(advertiser)) AS advertiser, sum(revenue) AS revenue, sum(receives) AS receives
    FROM daily_rpc
    GROUP BY date, upper(rtrim(country)),
             upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)),
             lower(rtrim(advertiser))
)
SELECT date, country, platform, advertiser, revenue, CAST(receives AS BIGINT) AS receives
FROM g
WHERE revenue IS NOT NULL AND revenue <> 0 AND coalesce(receives, 0) = 0
