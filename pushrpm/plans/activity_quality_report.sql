-- Per day counts of missing and implausible values in user activity.
SELECT date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE country IS NULL) AS BIGINT) AS null_country,
       CAST(count(*) FILTER (WHERE platform IS NULL) AS BIGINT) AS null_platform,
       CAST(count(*) FILTER (WHERE advertiser IS NULL) AS BIGINT) AS null_advertiser,
       CAST(count(*) FILTER (WHERE age IS NULL) AS BIGINT) AS null_age,
       CAST(count(*) FILTER (WHERE clicks IS NULL) AS BIGINT) AS null_clicks,
       CAST(count(*) FILTER (WHERE receives IS NULL) AS BIGINT) AS null_receives,
       CAST(count(*) FILTER (WHERE age < 0) AS BIGINT) AS negative_age,
       CAST(count(*) FILTER (WHERE clicks > receives) AS BIGINT) AS clicks_over_receives,
       CAST(count(*) FILTER (WHERE receives = 0) AS BIGINT) AS zero_receives
FROM user_metrics
GROUP BY date
