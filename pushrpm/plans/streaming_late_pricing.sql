-- Each activity row at the last rate loaded before it, else at the first one of the week after, else expired.
WITH activity AS (
    SELECT row_number() OVER () AS id, *, upper(rtrim(country)) AS c, lower(rtrim(platform)) AS p, lower(rtrim(advertiser)) AS a
    FROM activity_deliveries
), rates AS (
    SELECT date, upper(rtrim(country)) AS c, lower(rtrim(platform)) AS p, lower(rtrim(advertiser)) AS a, rpc, loaded_at AS at
    FROM rate_deliveries WHERE rpc IS NOT NULL
), found AS (
    SELECT m.id, arg_max(r.rpc, r.at) FILTER (r.at <= m.loaded_at) AS direct, max(r.at) FILTER (r.at <= m.loaded_at) AS known,
           arg_min(r.rpc, r.at) FILTER (r.at > m.loaded_at) AS later, min(r.at) FILTER (r.at > m.loaded_at) AS later_at
    FROM activity m JOIN rates r
      ON m.date = r.date AND m.c = r.c AND m.p = r.p AND m.a = r.a AND r.at <= m.loaded_at + INTERVAL 7 DAY
    GROUP BY m.id
)
SELECT loaded_at, date, country, platform, advertiser, age, clicks, receives, coalesce(direct, later) AS rpc,
       CAST(clicks * coalesce(direct, later) AS DECIMAL(38, 4)) AS revenue,
       CASE WHEN known IS NOT NULL THEN 'direct' WHEN later_at IS NOT NULL THEN 'waited' ELSE 'expired' END AS status,
       CASE WHEN known IS NOT NULL THEN loaded_at ELSE later_at END AS settled_at
FROM activity LEFT JOIN found USING (id)
