-- Rate rows, advertisers and receives per segment and window day, as_of 2025-10-15.
WITH seg AS (
    SELECT DISTINCT upper(rtrim(country)) AS country,
           upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS platform
    FROM segments
    WHERE country IS NOT NULL AND platform IS NOT NULL
),
days AS (
    SELECT CAST(d AS DATE) AS date
    FROM generate_series(TIMESTAMP '2025-10-06', TIMESTAMP '2025-10-14', INTERVAL 1 DAY) t(d)
),
r AS (
    SELECT date, upper(rtrim(country)) AS country,
           upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS platform,
           lower(rtrim(advertiser)) AS adv_key, receives, revenue
    FROM daily_rpc
    WHERE date BETWEEN DATE '2025-10-06' AND DATE '2025-10-14'
),
g AS (
    SELECT country, platform, date, count(*) AS rate_rows,
           count(DISTINCT coalesce(adv_key, chr(0) || 'null')) AS advertisers,
           sum(receives) AS receives,
           coalesce(CAST(1000 * sum(revenue) AS DOUBLE) / nullif(CAST(sum(receives) AS DOUBLE), 0), 0) AS raw
    FROM r GROUP BY country, platform, date
)
SELECT s.country, s.platform, d.date, CAST(coalesce(g.rate_rows, 0) AS BIGINT) AS rate_rows,
       CAST(coalesce(g.advertisers, 0) AS BIGINT) AS advertisers,
       CAST(coalesce(g.receives, 0) AS BIGINT) AS receives, coalesce(g.raw > 0, false) AS total_shown
FROM seg s CROSS JOIN days d
LEFT JOIN g ON g.country = s.country AND g.platform = s.platform AND g.date = d.date
