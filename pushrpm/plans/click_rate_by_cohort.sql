-- Clicks per thousand receives by country bucket, platform and age bucket over all dates.
WITH b AS (
    SELECT CASE WHEN upper(rtrim(country)) IN ('US', 'GB', 'CA', 'IN') THEN upper(rtrim(country))
                ELSE 'Other' END AS country,
           upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS platform,
           CASE WHEN age < 8 THEN '0-7' WHEN age < 22 THEN '8-21' ELSE '22+' END AS age_bucket,
           clicks, receives
    FROM user_metrics
),
g AS (
    SELECT country, platform, age_bucket, coalesce(sum(clicks), 0) AS clicks,
           coalesce(sum(receives), 0) AS receives
    FROM b GROUP BY ALL
)
SELECT country, platform, age_bucket, CAST(clicks AS BIGINT) AS clicks, CAST(receives AS BIGINT) AS receives,
       CAST(1000 * clicks AS DOUBLE) / nullif(CAST(receives AS DOUBLE), 0) AS ctr_per_mille
FROM g
