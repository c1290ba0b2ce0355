-- Advertisers with receives in 2025-10-01..2025-10-07 and none in 2025-10-08..2025-10-14 (as_of 2025-10-15).
WITH r AS (
    SELECT date, lower(rtrim(advertiser)) AS adv_key, rtrim(advertiser) AS name, receives
    FROM daily_rpc
    WHERE advertiser IS NOT NULL
),
g AS (
    SELECT adv_key, min(name) AS advertiser,
           sum(receives) FILTER (WHERE date BETWEEN DATE '2025-10-01' AND DATE '2025-10-07') AS prior_receives,
           count(*) FILTER (WHERE date BETWEEN DATE '2025-10-08' AND DATE '2025-10-14' AND receives > 0) AS recent,
           max(date) FILTER (WHERE date < DATE '2025-10-15' AND receives > 0) AS last_date
    FROM r GROUP BY adv_key
)
SELECT advertiser, CAST(prior_receives AS BIGINT) AS prior_receives, last_date
FROM g
WHERE prior_receives > 0 AND recent = 0
