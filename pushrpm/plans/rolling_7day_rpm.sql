-- Trailing seven-day sums and RPM per report segment, advertiser and day the advertiser has rows.
WITH seg AS (
    SELECT DISTINCT upper(rtrim(country)) AS country,
           upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS platform
    FROM segments
    WHERE country IS NOT NULL AND platform IS NOT NULL
),
r AS (
    SELECT date, upper(rtrim(country)) AS country,
           upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS platform,
           lower(rtrim(advertiser)) AS adv_key, rtrim(advertiser) AS name, receives, revenue
    FROM daily_rpc SEMI JOIN seg
      ON seg.country = upper(rtrim(daily_rpc.country))
     AND seg.platform = upper(substr(rtrim(daily_rpc.platform), 1, 1)) || lower(substr(rtrim(daily_rpc.platform), 2))
),
names AS (
    SELECT country, platform, adv_key, min(name) AS advertiser FROM r GROUP BY ALL
),
days AS (
    SELECT DISTINCT country, platform, adv_key, date FROM r
),
w AS (
    SELECT d.country, d.platform, d.adv_key, d.date,
           sum(r.receives) AS receives_7d, sum(r.revenue) AS revenue_7d,
           count(DISTINCT r.date) AS days_present
    FROM days d JOIN r
      ON r.country = d.country AND r.platform = d.platform
     AND r.adv_key IS NOT DISTINCT FROM d.adv_key
     AND r.date BETWEEN d.date - 6 AND d.date
    GROUP BY ALL
)
SELECT w.country, w.platform, n.advertiser, w.date,
       CAST(receives_7d AS BIGINT) AS receives_7d, CAST(revenue_7d AS DECIMAL(29, 4)) AS revenue_7d,
       days_present,
       round(coalesce(CAST(1000 * revenue_7d AS DOUBLE) / nullif(CAST(receives_7d AS DOUBLE), 0), 0) * 100) / 100 AS rpm_7d
FROM w JOIN names n
  ON n.country = w.country AND n.platform = w.platform AND n.adv_key IS NOT DISTINCT FROM w.adv_key
