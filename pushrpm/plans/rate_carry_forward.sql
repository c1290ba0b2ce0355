-- Activity priced with its day's rate, or the latest earlier rate of its key at most 7 days back.
WITH r AS (
    SELECT date, upper(rtrim(country)) AS c, upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS p, lower(rtrim(advertiser)) AS a, rpc
    FROM daily_rpc
    WHERE rpc IS NOT NULL
),
rd AS (SELECT DISTINCT c, p, a, date FROM r),
u AS (
    SELECT *, upper(rtrim(country)) AS c,
           upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS p,
           lower(rtrim(advertiser)) AS a
    FROM user_metrics
),
ud AS (
    SELECT ud.c, ud.p, ud.a, ud.date, max(rd.date) AS rate_date
    FROM (SELECT DISTINCT c, p, a, date FROM u) ud
    JOIN rd ON rd.c = ud.c AND rd.p = ud.p AND rd.a = ud.a
           AND rd.date BETWEEN ud.date - INTERVAL 7 DAY AND ud.date
    GROUP BY ALL
)
SELECT u.date, u.country, u.platform, u.advertiser, u.age, u.clicks, u.receives,
       ud.rate_date, r.rpc, ud.rate_date < u.date AS carried, u.clicks * r.rpc AS revenue
FROM u
LEFT JOIN ud ON ud.c = u.c AND ud.p = u.p AND ud.a = u.a AND ud.date = u.date
LEFT JOIN r ON r.c = u.c AND r.p = u.p AND r.a = u.a AND r.date = ud.rate_date
