-- Activity totals per day and normalised key over all activity rows.
SELECT date, upper(rtrim(country)) AS country, upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS platform, lower(rtrim(advertiser)) AS advertiser,
       CAST(count(*) AS BIGINT) AS rows, CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
       CAST(coalesce(sum(receives), 0) AS BIGINT) AS receives
FROM user_metrics
GROUP BY ALL
