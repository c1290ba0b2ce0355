WITH span AS (
    SELECT min(date) AS first_day, max(date) AS last_day FROM user_metrics
), priced AS (
    SELECT CASE WHEN upper(rtrim(a.country, ' ')) IN ('US', 'GB', 'CA', 'IN') THEN upper(rtrim(a.country, ' '))
                ELSE 'Other' END AS country,
           date_trunc('week', a.date - a.age)::DATE AS cohort, a.age, a.clicks * r.rpc AS money
    FROM user_metrics a
    LEFT JOIN daily_rpc r
      ON a.date = r.date AND upper(rtrim(a.country, ' ')) = upper(rtrim(r.country, ' '))
     AND lower(rtrim(a.platform, ' ')) = lower(rtrim(r.platform, ' '))
     AND lower(rtrim(a.advertiser, ' ')) = lower(rtrim(r.advertiser, ' '))
    WHERE a.age >= 0
), cohorts AS (
    SELECT country, cohort,
           (SELECT max(k) FROM range(0, 9) weeks(k) WHERE k = 0 OR cohort + (7 * k + 5)::INT <= last_day) AS weeks
    FROM (SELECT DISTINCT country, cohort FROM priced), span
    WHERE cohort >= first_day
), earned AS (
    SELECT country, cohort, weeks, k, coalesce(sum(money) FILTER (WHERE age < 7 * k), 0) AS until_week
    FROM cohorts JOIN priced USING (country, cohort), range(1, 9) life(k)
    WHERE weeks > 0 GROUP BY ALL
), growth AS (
    SELECT e.country, e.k, sum(n.until_week)::DOUBLE / nullif(sum(e.until_week), 0)::DOUBLE AS factor
    FROM earned e JOIN earned n ON n.country = e.country AND n.cohort = e.cohort AND n.k = e.k + 1
    WHERE e.weeks > e.k GROUP BY ALL
)
SELECT e.country, e.cohort, e.weeks, e.until_week::DECIMAL(38, 4) AS earned,
       CASE WHEN e.weeks = 8 THEN e.until_week::DOUBLE
            WHEN (SELECT count(factor) FROM growth g WHERE g.country = e.country AND g.k >= e.weeks) = 8 - e.weeks
            THEN e.until_week::DOUBLE * (SELECT product(factor) FROM growth g WHERE g.country = e.country AND g.k >= e.weeks)
       END AS projected
FROM earned e WHERE e.k = e.weeks
