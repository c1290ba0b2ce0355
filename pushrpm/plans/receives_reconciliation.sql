-- Receives in the revenue feed against receives summed from activity, per day and key.
WITH f AS (
    SELECT date, upper(rtrim(country)) AS country, upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS platform,
           lower(rtrim(advertiser)) AS advertiser, sum(receives) AS receives
    FROM daily_rpc
    WHERE country IS NOT NULL AND platform IS NOT NULL AND advertiser IS NOT NULL
    GROUP BY ALL
),
a AS (
    SELECT date, upper(rtrim(country)) AS country, upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS platform,
           lower(rtrim(advertiser)) AS advertiser, sum(receives) AS receives
    FROM user_metrics
    WHERE country IS NOT NULL AND platform IS NOT NULL AND advertiser IS NOT NULL
    GROUP BY ALL
)
SELECT coalesce(f.date, a.date) AS date, coalesce(f.country, a.country) AS country,
       coalesce(f.platform, a.platform) AS platform, coalesce(f.advertiser, a.advertiser) AS advertiser,
       CAST(coalesce(f.receives, 0) AS BIGINT) AS feed_receives,
       CAST(coalesce(a.receives, 0) AS BIGINT) AS activity_receives,
       CAST(coalesce(f.receives, 0) - coalesce(a.receives, 0) AS BIGINT) AS difference,
       f.date IS NOT NULL AS in_feed, a.date IS NOT NULL AS in_activity
FROM f FULL OUTER JOIN a
  ON f.date = a.date AND f.country = a.country AND f.platform = a.platform AND f.advertiser = a.advertiser
