-- Advertisers whose names collide with the total labels Blended and Total.
WITH v AS (
    SELECT 'daily_rpc' AS source, advertiser, date, receives FROM daily_rpc
    UNION ALL SELECT 'user_metrics', advertiser, date, receives FROM user_metrics
)
SELECT source, advertiser, date, CAST(count(*) AS BIGINT) AS rows,
       CAST(coalesce(sum(receives), 0) AS BIGINT) AS receives
FROM v
WHERE lower(rtrim(advertiser)) IN ('blended', 'total')
GROUP BY ALL
