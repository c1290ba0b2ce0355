-- Share of each day's receives by age bucket within each country bucket.
WITH b AS (
    SELECT date,
           CASE WHEN upper(rtrim(country)) IN ('US', 'GB', 'CA', 'IN') THEN upper(rtrim(country))
                ELSE 'Other' END AS country,
           CASE WHEN age < 8 THEN '0-7' WHEN age < 22 THEN '8-21' ELSE '22+' END AS age_bucket,
           receives
    FROM user_metrics
),
g AS (
    SELECT date, country, age_bucket, count(*) AS rows, coalesce(sum(receives), 0) AS receives
    FROM b GROUP BY ALL
)
SELECT date, country, age_bucket, CAST(rows AS BIGINT) AS rows, CAST(receives AS BIGINT) AS receives,
       CAST(receives AS DOUBLE) / nullif(CAST(sum(receives) OVER (PARTITION BY date, country) AS DOUBLE), 0)
           AS share
FROM g
