-- A segment's change in blended RPM between two weeks, split by advertiser, for as_of 2025-10-15.
WITH seg AS (
    SELECT DISTINCT upper(rtrim(country)) AS country,
           upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS platform
    FROM segments
),
r AS (
    SELECT upper(rtrim(country)) AS country,
           upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS platform,
           lower(rtrim(advertiser)) AS advertiser, date >= DATE '2025-10-08' AS now, receives, revenue
    FROM daily_rpc
    WHERE date BETWEEN DATE '2025-10-01' AND DATE '2025-10-14'
),
g AS (
    SELECT country, platform, advertiser,
           CAST(coalesce(sum(receives) FILTER (now), 0) AS DOUBLE) AS r1,
           CAST(coalesce(sum(receives) FILTER (NOT now), 0) AS DOUBLE) AS r0,
           CAST(1000 * coalesce(sum(revenue) FILTER (now), 0) AS DOUBLE) AS v1,
           CAST(1000 * coalesce(sum(revenue) FILTER (NOT now), 0) AS DOUBLE) AS v0
    FROM r SEMI JOIN seg USING (country, platform) GROUP BY ALL
),
t AS (
    SELECT *, sum(r1) OVER w AS t1, sum(r0) OVER w AS t0, sum(v0) OVER w AS w0,
           CASE WHEN r0 > 0 THEN v0 / r0 WHEN r1 > 0 THEN v1 / r1 ELSE 0 END AS q
    FROM g WINDOW w AS (PARTITION BY country, platform)
),
e AS (
    SELECT *, r1 / t1 - r0 / t0 AS shift FROM t WHERE t1 > 0 AND t0 > 0
)
SELECT country, platform, advertiser, round(shift * (q - w0 / t0) * 10000) / 10000 AS mix_effect,
       round((v1 / t1 - v0 / t0 - shift * q) * 10000) / 10000 AS rate_effect
FROM e
