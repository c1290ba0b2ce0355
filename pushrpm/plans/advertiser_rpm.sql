-- Segment report for as_of 2025-10-15: the nine days 2025-10-06 to 2025-10-14.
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
    WHERE date BETWEEN DATE '2025-10-06' AND DATE '2025-10-14'
),
g AS (
    SELECT country, platform, date, min(name) AS name, grouping(adv_key) = 1 AS is_total,
           sum(receives) AS receives, sum(revenue) AS revenue
    FROM r SEMI JOIN seg USING (country, platform)
    GROUP BY GROUPING SETS ((country, platform, date, adv_key), (country, platform, date))
),
ratio AS (
    SELECT *, coalesce(CAST(1000 * revenue AS DOUBLE) / nullif(CAST(receives AS DOUBLE), 0), 0) AS raw
    FROM g
)
SELECT country, platform, date,
       CASE WHEN is_total THEN 'Blended' ELSE name END AS advertiser,
       is_total, CAST(receives AS BIGINT) AS receives, round(raw * 100) / 100 AS rpm
FROM ratio
WHERE raw > 0
