WITH reported AS (
    SELECT date, upper(rtrim(country, ' ')) AS country,
           upper(left(rtrim(platform, ' '), 1)) || lower(substr(rtrim(platform, ' '), 2)) AS platform,
           lower(rtrim(advertiser, ' ')) AS advertiser, sum(revenue) AS reported
    FROM daily_rpc WHERE revenue IS NOT NULL GROUP BY ALL
), clicked AS (
    SELECT date, upper(rtrim(country, ' ')) AS country,
           upper(left(rtrim(platform, ' '), 1)) || lower(substr(rtrim(platform, ' '), 2)) AS platform,
           lower(rtrim(advertiser, ' ')) AS advertiser,
           CASE WHEN age < 8 THEN '0-7' WHEN age < 22 THEN '8-21' ELSE '22+' END AS age_bucket,
           CASE WHEN age < 8 THEN 1 WHEN age < 22 THEN 2 ELSE 3 END AS bucket_order,
           sum(clicks)::HUGEINT AS clicks
    FROM user_metrics WHERE clicks > 0 GROUP BY ALL
), exact AS (
    SELECT r.*, age_bucket, bucket_order,
           (reported * 10000)::HUGEINT * clicks AS steps,
           (sum(clicks) OVER key)::HUGEINT AS total
    FROM reported r LEFT JOIN clicked c USING (date, country, platform, advertiser)
    WINDOW key AS (PARTITION BY r.date, r.country, r.platform, r.advertiser)
), rounded AS (
    SELECT *, ((steps % total) + total) % total AS lost FROM exact
), ranked AS (
    SELECT *, row_number() OVER (key ORDER BY lost DESC, bucket_order) AS place,
           (sum(lost) OVER key)::HUGEINT // total AS missing
    FROM rounded
    WINDOW key AS (PARTITION BY date, country, platform, advertiser)
)
SELECT date, country, platform, advertiser, age_bucket,
       CASE WHEN age_bucket IS NULL THEN reported::DECIMAL(38, 4)
            ELSE ((steps - lost) // total + (place <= missing)::INT)::DECIMAL(38, 4) * 0.0001::DECIMAL(4, 4)
       END::DECIMAL(38, 4) AS revenue
FROM ranked
