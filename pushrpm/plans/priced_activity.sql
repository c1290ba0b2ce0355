-- Every activity row paired with each rate row of its day and key (left outer).
WITH r AS (
    SELECT date, upper(rtrim(country)) AS k_country,
           upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS k_platform,
           lower(rtrim(advertiser)) AS k_advertiser, rpc
    FROM daily_rpc
)
SELECT u.date, u.country, u.platform, u.advertiser, u.age, u.clicks, u.receives, r.rpc,
       u.clicks * r.rpc AS revenue
FROM user_metrics u LEFT JOIN r
  ON r.date = u.date AND r.k_country = upper(rtrim(u.country))
 AND r.k_platform = upper(substr(rtrim(u.platform), 1, 1)) || lower(substr(rtrim(u.platform), 2))
 AND r.k_advertiser = lower(rtrim(u.advertiser))
