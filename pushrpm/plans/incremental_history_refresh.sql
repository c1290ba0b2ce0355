-- Daily receives, revenue and RPM per normalised key over all rate rows.
SELECT date, upper(rtrim(country)) AS country, upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS platform, min(rtrim(advertiser)) AS advertiser,
       CAST(sum(receives) AS BIGINT) AS receives, sum(revenue) AS revenue,
       round(coalesce(CAST(1000 * sum(revenue) AS DOUBLE) / nullif(CAST(sum(receives) AS DOUBLE), 0), 0) * 100) / 100
           AS rpm
FROM daily_rpc
GROUP BY date, upper(rtrim(country)), upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)), lower(rtrim(advertiser))
