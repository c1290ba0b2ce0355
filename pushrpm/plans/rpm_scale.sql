-- RPM range and half-dollar axis ticks per segment, from the segment report for as_of 2025-10-15.
WITH seg AS (
    SELECT DISTINCT upper(rtrim(country)) AS country,
           upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS platform
    FROM segments
    WHERE country IS NOT NULL AND platform IS NOT NULL
),
r AS (
    SELECT date, upper(rtrim(country)) AS country,
           upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS platform,
           lower(rtrim(advertiser)) AS adv_key, receives, revenue
    FROM daily_rpc
    WHERE date BETWEEN DATE '2025-10-06' AND DATE '2025-10-14'
),
g AS (
    SELECT country, platform,
           coalesce(CAST(1000 * sum(revenue) AS DOUBLE) / nullif(CAST(sum(receives) AS DOUBLE), 0), 0) AS raw
    FROM r SEMI JOIN seg USING (country, platform)
    GROUP BY GROUPING SETS ((country, platform, date, adv_key), (country, platform, date))
),
m AS (
    SELECT country, platform, min(round(raw * 100) / 100) AS rpm_min, max(round(raw * 100) / 100) AS rpm_max
    FROM g WHERE raw > 0 GROUP BY ALL
),
n AS (
    SELECT *, CAST(floor(rpm_min) AS DOUBLE) AS lo,
           CAST(ceil((CAST(ceil(rpm_max) AS DOUBLE) * CAST(1.1 AS DOUBLE) - CAST(floor(rpm_min) AS DOUBLE)) / 0.5)
                AS BIGINT) AS k
    FROM m
)
SELECT country, platform, rpm_min, rpm_max, lo + 0.5 * CAST(i AS DOUBLE) AS tick
FROM n, LATERAL (SELECT unnest(range(0, greatest(k, 0))) AS i)
