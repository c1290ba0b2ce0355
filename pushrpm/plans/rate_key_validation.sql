-- Rate keys that break the assumed grain: incomplete keys and keys delivered more than once.
WITH k AS (
    SELECT date, upper(rtrim(country)) AS country,
           upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS platform,
           lower(rtrim(advertiser)) AS advertiser,
           {'d': date, 'c': daily_rpc.country, 'p': daily_rpc.platform, 'a': daily_rpc.advertiser,
            'r': receives, 'v': revenue, 'x': rpc} AS raw
    FROM daily_rpc
),
g AS (
    SELECT date, country, platform, advertiser, count(*) AS rows, count(DISTINCT raw) AS distinct_rows
    FROM k GROUP BY ALL
)
SELECT date, country, platform, advertiser,
       CASE WHEN date IS NULL OR country IS NULL OR platform IS NULL OR advertiser IS NULL THEN 'incomplete'
            WHEN rows > 1 THEN 'repeated' END AS reason,
       CAST(rows AS BIGINT) AS rows, CAST(distinct_rows AS BIGINT) AS distinct_rows
FROM g
WHERE date IS NULL OR country IS NULL OR platform IS NULL OR advertiser IS NULL OR rows > 1
