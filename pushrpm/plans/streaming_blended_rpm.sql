-- Blended receives, revenue and RPM per report segment and day over all rate rows.
WITH seg AS (
    SELECT DISTINCT upper(rtrim(country)) AS country, upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS platform
    FROM segments
    WHERE country IS NOT NULL AND platform IS NOT NULL
),
g AS (
    SELECT upper(rtrim(country)) AS country, upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS platform, date,
           sum(receives) AS receives, sum(revenue) AS revenue
    FROM daily_rpc
    GROUP BY ALL
)
SELECT country, platform, date, CAST(receives AS BIGINT) AS receives, revenue,
       round(coalesce(CAST(1000 * revenue AS DOUBLE) / nullif(CAST(receives AS DOUBLE), 0), 0) * 100) / 100 AS rpm
FROM g SEMI JOIN seg USING (country, platform)
