-- Each distinct activity row once.
SELECT DISTINCT date, country, platform, advertiser, age, clicks, receives
FROM user_metrics
