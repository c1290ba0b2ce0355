-- Ten advertisers with the most revenue per report segment, as_of 2025-10-15.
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
    WHERE date BETWEEN DATE '2025-10-06' AND DATE '2025-10-14'
),
g AS (
    SELECT country, platform, min(name) AS advertiser, sum(revenue) AS revenue, sum(receives) AS receives
    FROM r WHERE adv_key IS NOT NULL
    GROUP BY country, platform, adv_key
    HAVING sum(revenue) IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY country, platform ORDER BY revenue DESC, advertiser ASC) AS rank
    FROM g
)
SELECT country, platform, CAST(rank AS INTEGER) AS rank, advertiser, revenue, CAST(receives AS BIGINT) AS receives,
       round(coalesce(CAST(1000 * revenue AS DOUBLE) / nullif(CAST(receives AS DOUBLE), 0), 0) * 100) / 100 AS rpm
FROM ranked
WHERE rank <= 10
