-- Countries ranked by revenue in each calendar month; ties share a rank.
WITH g AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, upper(rtrim(country)) AS country,
           sum(revenue) AS revenue, coalesce(sum(receives), 0) AS receives
    FROM daily_rpc
    WHERE country IS NOT NULL
    GROUP BY ALL
)
SELECT month, country, revenue, CAST(receives AS BIGINT) AS receives,
       CAST(rank() OVER (PARTITION BY month ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
FROM g
WHERE revenue IS NOT NULL
