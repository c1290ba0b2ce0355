-- Rate rows delivered more than once, with their number of copies.
SELECT date, country, platform, advertiser, receives, revenue, rpc, CAST(count(*) AS BIGINT) AS copies
FROM daily_rpc
GROUP BY ALL
HAVING count(*) > 1
