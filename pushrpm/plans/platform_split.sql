-- Receives, revenue and RPM per day, country and platform, with the platform's share.
WITH g AS (
    SELECT date, upper(rtrim(country)) AS country,
           upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS platform,
           coalesce(sum(receives), 0) AS receives, sum(revenue) AS revenue
    FROM daily_rpc GROUP BY ALL
)
SELECT date, country, platform, CAST(receives AS BIGINT) AS receives, revenue, round(coalesce(CAST(1000 * revenue AS DOUBLE) / nullif(CAST(receives AS DOUBLE), 0), 0) * 100) / 100 AS rpm,
       CAST(receives AS DOUBLE) / nullif(CAST(sum(receives) OVER (PARTITION BY date, country) AS DOUBLE), 0)
           AS share
FROM g
