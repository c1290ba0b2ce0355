-- Unpriced activity rows and receives per day and country.
WITH r AS (
    SELECT DISTINCT date, upper(rtrim(country)) AS c, upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS p, lower(rtrim(advertiser)) AS a
    FROM daily_rpc
),
u AS (
    SELECT date, upper(rtrim(country)) AS c, upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS p, lower(rtrim(advertiser)) AS a, receives
    FROM user_metrics
)
SELECT date, c AS country, CAST(count(*) AS BIGINT) AS rows,
       CAST(coalesce(sum(receives), 0) AS BIGINT) AS receives
FROM u ANTI JOIN r USING (date, c, p, a)
GROUP BY date, c
