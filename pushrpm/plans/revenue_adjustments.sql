-- Each activity row priced with the last rate loaded before it and with the last rate of all.
WITH r AS (
    SELECT date, upper(rtrim(country)) AS country,
           upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS platform,
           lower(rtrim(advertiser)) AS advertiser, rpc, loaded_at
    FROM rate_deliveries
),
a AS (
    SELECT date, upper(rtrim(country)) AS country,
           upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS platform,
           lower(rtrim(advertiser)) AS advertiser, clicks, loaded_at
    FROM activity_deliveries
),
latest AS (
    SELECT * FROM r
    QUALIFY row_number() OVER (PARTITION BY date, country, platform, advertiser ORDER BY loaded_at DESC) = 1
),
sums AS (
    SELECT a.date, a.country, a.platform, a.advertiser,
           coalesce(sum(a.clicks * known.rpc), 0) AS booked, coalesce(sum(a.clicks * latest.rpc), 0) AS current
    FROM a ASOF LEFT JOIN r AS known
      ON a.date = known.date AND a.country = known.country AND a.platform = known.platform
     AND a.advertiser = known.advertiser AND a.loaded_at >= known.loaded_at
    LEFT JOIN latest
      ON a.date = latest.date AND a.country = latest.country AND a.platform = latest.platform
     AND a.advertiser = latest.advertiser
    GROUP BY ALL
)
SELECT date, country, platform, advertiser, CAST(booked AS DECIMAL(38, 4)) AS booked,
       CAST(current AS DECIMAL(38, 4)) AS current, CAST(current - booked AS DECIMAL(38, 4)) AS adjustment
FROM sums
WHERE booked <> current
