-- Maximal runs of consecutive days on which an advertiser's summed receives are above 0.
WITH r AS (
    SELECT date, lower(rtrim(advertiser)) AS adv_key, rtrim(advertiser) AS name, receives, revenue
    FROM daily_rpc
    WHERE advertiser IS NOT NULL
),
names AS (
    SELECT adv_key, min(name) AS advertiser FROM r GROUP BY adv_key
),
active AS (
    SELECT adv_key, date, sum(receives) AS receives, sum(revenue) AS revenue
    FROM r GROUP BY adv_key, date
    HAVING sum(receives) > 0
),
islands AS (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY adv_key ORDER BY date) AS INTEGER) AS island
    FROM active
)
SELECT n.advertiser, min(date) AS first_day, max(date) AS last_day,
       CAST(max(date) - min(date) + 1 AS INTEGER) AS days,
       CAST(sum(receives) AS BIGINT) AS receives, CAST(sum(revenue) AS DECIMAL(29, 4)) AS revenue
FROM islands JOIN names n USING (adv_key)
GROUP BY n.advertiser, islands.adv_key, island
