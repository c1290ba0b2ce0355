-- Receives of the Blended total that come from advertisers the report hides, as_of 2025-10-15.
WITH seg AS (
    SELECT DISTINCT upper(rtrim(country)) AS country,
           upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS platform
    FROM segments
    WHERE country IS NOT NULL AND platform IS NOT NULL
),
r AS (
    SELECT date, upper(rtrim(country)) AS country,
           upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS platform,
           lower(rtrim(advertiser)) AS adv_key, receives, revenue
    FROM daily_rpc
    WHERE date BETWEEN DATE '2025-10-06' AND DATE '2025-10-14'
),
g AS (
    SELECT country, platform, date, adv_key, sum(receives) AS receives,
           coalesce(CAST(1000 * sum(revenue) AS DOUBLE) / nullif(CAST(sum(receives) AS DOUBLE), 0), 0) AS raw
    FROM r SEMI JOIN seg USING (country, platform)
    GROUP BY country, platform, date, adv_key
),
t AS (
    SELECT country, platform, date,
           coalesce(CAST(1000 * sum(revenue) AS DOUBLE) / nullif(CAST(sum(receives) AS DOUBLE), 0), 0) AS raw
    FROM r SEMI JOIN seg USING (country, platform)
    GROUP BY country, platform, date
)
SELECT g.country, g.platform, g.date,
       CAST(coalesce(sum(g.receives), 0) AS BIGINT) AS total_receives,
       CAST(coalesce(sum(g.receives) FILTER (WHERE g.raw > 0), 0) AS BIGINT) AS shown_receives,
       CAST(coalesce(sum(g.receives), 0) - coalesce(sum(g.receives) FILTER (WHERE g.raw > 0), 0) AS BIGINT)
           AS hidden_receives,
       CAST(count(*) FILTER (WHERE NOT g.raw > 0) AS BIGINT) AS hidden_advertisers,
       any_value(t.raw) > 0 AS total_shown
FROM g JOIN t ON g.country = t.country AND g.platform = t.platform AND g.date = t.date
GROUP BY g.country, g.platform, g.date
