-- Segment days whose blended RPM is more than three standard deviations off the prior four weeks.
WITH seg AS (
    SELECT DISTINCT upper(rtrim(country)) AS country, upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS platform
    FROM segments
    WHERE country IS NOT NULL AND platform IS NOT NULL
),
r AS (
    SELECT date, upper(rtrim(country)) AS country, upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS platform, receives, revenue
    FROM daily_rpc
),
d AS (
    SELECT country, platform, date,
           coalesce(CAST(1000 * sum(revenue) AS DOUBLE) / nullif(CAST(sum(receives) AS DOUBLE), 0), 0) AS rpm
    FROM r SEMI JOIN seg USING (country, platform)
    GROUP BY ALL
),
s AS (
    SELECT *, count(rpm) OVER w AS n, avg(rpm) OVER w AS baseline_mean, stddev_pop(rpm) OVER w AS baseline_std
    FROM d
    WINDOW w AS (PARTITION BY country, platform ORDER BY date
                 RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT country, platform, date, rpm, baseline_mean, baseline_std,
       (rpm - baseline_mean) / baseline_std AS z
FROM s
WHERE n >= 14 AND baseline_std > 0 AND abs(rpm - baseline_mean) > 3 * baseline_std
