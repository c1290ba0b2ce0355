-- Rate keys delivered with different numbers.
WITH r AS (
    SELECT date, upper(rtrim(country)) AS country,
           upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS platform,
           lower(rtrim(advertiser)) AS advertiser, receives, revenue, rpc
    FROM daily_rpc
    WHERE country IS NOT NULL AND platform IS NOT NULL AND advertiser IS NOT NULL
)
SELECT date, country, platform, advertiser,
       CAST(count(DISTINCT {'a': receives, 'b': revenue, 'c': rpc}) AS BIGINT) AS versions,
       CAST(count(*) AS BIGINT) AS rows, min(revenue) AS min_revenue, max(revenue) AS max_revenue,
       min(rpc) AS min_rpc, max(rpc) AS max_rpc
FROM r
GROUP BY ALL
HAVING count(DISTINCT {'a': receives, 'b': revenue, 'c': rpc}) >= 2
