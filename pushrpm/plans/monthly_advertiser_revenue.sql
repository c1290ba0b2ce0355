-- Monthly receives, revenue, RPM and active days per advertiser over all segments.
WITH g AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, min(rtrim(advertiser)) AS advertiser,
           sum(receives) AS receives, sum(revenue) AS revenue, count(DISTINCT date) AS active_days
    FROM daily_rpc
    GROUP BY CAST(date_trunc('month', date) AS DATE), lower(rtrim(advertiser))
)
SELECT month, advertiser, CAST(receives AS BIGINT) AS receives, revenue, round(coalesce(CAST(1000 * revenue AS DOUBLE) / nullif(CAST(receives AS DOUBLE), 0), 0) * 100) / 100 AS rpm,
       CAST(active_days AS BIGINT) AS active_days
FROM g
