-- What each daily load of rates held and changed, compared with the loads before it.
WITH keyed AS (
    SELECT *, CAST(loaded_at AS DATE) AS load_date, upper(rtrim(country)) AS c,
           upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS p, lower(rtrim(advertiser)) AS a
    FROM rate_deliveries
), latest AS (
    SELECT load_date, date, c, p, a, receives, revenue, rpc FROM keyed
    WHERE c IS NOT NULL AND p IS NOT NULL AND a IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY load_date, date, c, p, a ORDER BY loaded_at DESC) = 1
), compared AS (
    SELECT load_date, date, CASE
        WHEN lag(load_date) OVER before IS NULL THEN 'new'
        WHEN lag(receives) OVER before IS NOT DISTINCT FROM receives AND lag(revenue) OVER before IS NOT DISTINCT FROM revenue
             AND lag(rpc) OVER before IS NOT DISTINCT FROM rpc THEN 'unchanged'
        ELSE 'changed' END AS outcome
    FROM latest WINDOW before AS (PARTITION BY date, c, p, a ORDER BY load_date)
), changes AS (
    SELECT load_date, count(*) FILTER (outcome = 'new') AS new_keys, count(*) FILTER (outcome = 'changed') AS changed_keys,
           count(*) FILTER (outcome = 'unchanged') AS unchanged_keys,
           count(DISTINCT date) FILTER (outcome <> 'unchanged') AS days_touched
    FROM compared GROUP BY load_date
)
SELECT load_date, count(*) AS rows, count(*) FILTER (c IS NULL OR p IS NULL OR a IS NULL) AS rejected,
       coalesce(any_value(new_keys), 0) AS new_keys, coalesce(any_value(changed_keys), 0) AS changed_keys,
       coalesce(any_value(unchanged_keys), 0) AS unchanged_keys, coalesce(any_value(days_touched), 0) AS days_touched
FROM keyed LEFT JOIN changes USING (load_date)
GROUP BY load_date
