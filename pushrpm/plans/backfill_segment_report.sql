-- The segment report for every as_of from 2025-08-10 to 2025-11-01, tagged with its as_of.
WITH seg AS (
    SELECT DISTINCT upper(rtrim(country)) AS country,
           upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS platform
    FROM segments
    WHERE country IS NOT NULL AND platform IS NOT NULL
),
r AS (
    SELECT date, upper(rtrim(country)) AS country,
           upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS platform,
           lower(rtrim(advertiser)) AS adv_key, rtrim(advertiser) AS name, receives, revenue
    FROM daily_rpc
),
g AS (
    SELECT country, platform, date, min(name) AS name, grouping(adv_key) = 1 AS is_total,
           sum(receives) AS receives,
           coalesce(CAST(1000 * sum(revenue) AS DOUBLE) / nullif(CAST(sum(receives) AS DOUBLE), 0), 0) AS raw
    FROM r SEMI JOIN seg USING (country, platform)
    GROUP BY GROUPING SETS ((country, platform, date, adv_key), (country, platform, date))
),
runs AS (
    SELECT CAST(d AS DATE) AS as_of
    FROM generate_series(TIMESTAMP '2025-08-10', TIMESTAMP '2025-11-01', INTERVAL 1 DAY) t(d)
)
SELECT runs.as_of, country, platform, date,
       CASE WHEN is_total THEN 'Blended' ELSE name END AS advertiser,
       is_total, CAST(receives AS BIGINT) AS receives, round(raw * 100) / 100 AS rpm
FROM g JOIN runs ON g.date BETWEEN runs.as_of - INTERVAL 9 DAY AND runs.as_of - INTERVAL 1 DAY
WHERE raw > 0
