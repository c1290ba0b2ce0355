-- Receives per day and normalised country as user activity sums them and as the revenue feed reports them.
SELECT coalesce(a.date, r.date) AS date, coalesce(a.country, r.country) AS country,
       a.activity_receives, r.feed_receives
FROM (SELECT date, upper(rtrim(country)) AS country, sum(receives) AS activity_receives
      FROM user_metrics GROUP BY date, upper(rtrim(country))) a
FULL OUTER JOIN
     (SELECT date, upper(rtrim(country)) AS country, sum(receives) AS feed_receives
      FROM daily_rpc GROUP BY date, upper(rtrim(country))) r
  ON a.date = r.date AND a.country IS NOT DISTINCT FROM r.country
