-- Activity rows delivered more than once, with their number of copies.
SELECT date, country, platform, advertiser, age, clicks, receives, CAST(count(*) AS BIGINT) AS copies
FROM user_metrics
GROUP BY ALL
HAVING count(*) > 1
