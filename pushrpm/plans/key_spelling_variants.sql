-- Raw key spellings that the reports merge because they differ only in case or trailing spaces.
WITH v AS (
    SELECT 'daily_rpc' AS source, 'country' AS field, country AS spelling FROM daily_rpc
    UNION ALL SELECT 'daily_rpc', 'platform', platform FROM daily_rpc
    UNION ALL SELECT 'daily_rpc', 'advertiser', advertiser FROM daily_rpc
    UNION ALL SELECT 'user_metrics', 'country', country FROM user_metrics
    UNION ALL SELECT 'user_metrics', 'platform', platform FROM user_metrics
    UNION ALL SELECT 'user_metrics', 'advertiser', advertiser FROM user_metrics
),
s AS (
    SELECT source, field, lower(rtrim(spelling)) AS normalised, spelling, count(*) AS rows
    FROM v WHERE spelling IS NOT NULL
    GROUP BY ALL
)
SELECT source, field, normalised, spelling, CAST(rows AS BIGINT) AS rows
FROM s
QUALIFY count(*) OVER (PARTITION BY source, field, normalised) >= 2
