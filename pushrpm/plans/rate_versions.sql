-- Each change of a rate's numbers starts a version, which holds until the next one.
WITH d AS (
    SELECT date, upper(rtrim(country)) AS country,
           upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS platform,
           lower(rtrim(advertiser)) AS advertiser, receives, revenue, rpc, loaded_at
    FROM rate_deliveries
    WHERE country IS NOT NULL AND platform IS NOT NULL AND advertiser IS NOT NULL
),
marked AS (
    SELECT *, CASE WHEN row_number() OVER w > 1
                    AND receives IS NOT DISTINCT FROM lag(receives) OVER w
                    AND revenue IS NOT DISTINCT FROM lag(revenue) OVER w
                    AND rpc IS NOT DISTINCT FROM lag(rpc) OVER w THEN 0 ELSE 1 END AS starts
    FROM d WINDOW w AS (PARTITION BY date, country, platform, advertiser ORDER BY loaded_at)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY date, country, platform, advertiser ORDER BY loaded_at) AS version
    FROM marked
),
spans AS (
    SELECT date, country, platform, advertiser, CAST(version AS BIGINT) AS version, min(receives) AS receives,
           min(revenue) AS revenue, min(rpc) AS rpc, min(loaded_at) AS valid_from
    FROM numbered GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY date, country, platform, advertiser ORDER BY version) AS valid_to
FROM spans
