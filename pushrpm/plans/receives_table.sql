-- Advertiser x day receives text table of the segment report for as_of 2025-10-15; Total row last.
WITH report AS (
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
),
cells AS (
    SELECT country, platform, is_total,
           CASE WHEN is_total THEN 'Total' ELSE advertiser END AS advertiser,
           date, format('{:,}', receives) AS cell
    FROM report
),
wide AS (
    SELECT country, platform, advertiser, is_total,
       coalesce(max(CASE WHEN date = DATE '2025-10-06' THEN cell END), '-') AS "2025-10-06",
       coalesce(max(CASE WHEN date = DATE '2025-10-07' THEN cell END), '-') AS "2025-10-07",
       coalesce(max(CASE WHEN date = DATE '2025-10-08' THEN cell END), '-') AS "2025-10-08",
       coalesce(max(CASE WHEN date = DATE '2025-10-09' THEN cell END), '-') AS "2025-10-09",
       coalesce(max(CASE WHEN date = DATE '2025-10-10' THEN cell END), '-') AS "2025-10-10",
       coalesce(max(CASE WHEN date = DATE '2025-10-11' THEN cell END), '-') AS "2025-10-11",
       coalesce(max(CASE WHEN date = DATE '2025-10-12' THEN cell END), '-') AS "2025-10-12",
       coalesce(max(CASE WHEN date = DATE '2025-10-13' THEN cell END), '-') AS "2025-10-13",
       coalesce(max(CASE WHEN date = DATE '2025-10-14' THEN cell END), '-') AS "2025-10-14"
    FROM cells
    GROUP BY country, platform, advertiser, is_total
)
SELECT country, platform,
       CAST(row_number() OVER (PARTITION BY country, platform
                               ORDER BY is_total, advertiser NULLS FIRST) AS BIGINT) AS row_pos,
       * EXCLUDE (country, platform)
FROM wide
