-- Monthly bills from the revenue known when each month closed, with later changes as corrections.
WITH keyed AS (
    SELECT date, upper(rtrim(country)) AS c, lower(rtrim(platform)) AS p, lower(rtrim(advertiser)) AS advertiser, revenue,
           loaded_at, CAST(date_trunc('month', CAST(loaded_at AS DATE) - 1) AS DATE) AS statement_month
    FROM rate_deliveries WHERE country IS NOT NULL AND platform IS NOT NULL AND advertiser IS NOT NULL
), balances AS (
    SELECT *, coalesce(revenue, 0) AS balance FROM keyed
    QUALIFY row_number() OVER (PARTITION BY statement_month, date, c, p, advertiser ORDER BY loaded_at DESC) = 1
), changes AS (
    SELECT *, balance - coalesce(lag(balance) OVER (PARTITION BY date, c, p, advertiser ORDER BY statement_month), 0) AS amount
    FROM balances
)
SELECT statement_month, advertiser, CAST(date_trunc('month', date) AS DATE) AS earned_month,
       CAST(sum(amount) AS DECIMAL(38, 4)) AS amount
FROM changes GROUP BY ALL HAVING sum(amount) <> 0
