-- Receives, revenue and RPM at every level of country, platform and advertiser, as_of 2025-10-15.
WITH r AS (
    SELECT upper(rtrim(country)) AS country, upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS platform,
           lower(rtrim(advertiser)) AS adv_key, rtrim(advertiser) AS name, receives, revenue
    FROM daily_rpc
    WHERE date BETWEEN DATE '2025-10-06' AND DATE '2025-10-14'
),
g AS (
    SELECT country, platform, CASE WHEN grouping(adv_key) = 0 THEN min(name) END AS advertiser,
           grouping(country) = 0 AS by_country, grouping(platform) = 0 AS by_platform,
           grouping(adv_key) = 0 AS by_advertiser, sum(receives) AS receives, sum(revenue) AS revenue
    FROM r
    GROUP BY CUBE (country, platform, adv_key)
)
SELECT country, platform, advertiser, by_country, by_platform, by_advertiser,
       CAST(receives AS BIGINT) AS receives, revenue,
       round(coalesce(CAST(1000 * revenue AS DOUBLE) / nullif(CAST(receives AS DOUBLE), 0), 0) * 100) / 100 AS rpm
FROM g
