-- The revenue feed with normalised keys: one row per stored row.
SELECT date, upper(rtrim(country)) AS country,
       upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS platform,
       rtrim(advertiser) AS advertiser, receives, revenue, rpc
FROM daily_rpc
