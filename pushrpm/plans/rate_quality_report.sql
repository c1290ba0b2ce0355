-- Per day counts of missing and implausible values in the revenue feed.
SELECT date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE country IS NULL) AS BIGINT) AS null_country,
       CAST(count(*) FILTER (WHERE platform IS NULL) AS BIGINT) AS null_platform,
       CAST(count(*) FILTER (WHERE advertiser IS NULL) AS BIGINT) AS null_advertiser,
       CAST(count(*) FILTER (WHERE receives IS NULL) AS BIGINT) AS null_receives,
       CAST(count(*) FILTER (WHERE revenue IS NULL) AS BIGINT) AS null_revenue,
       CAST(count(*) FILTER (WHERE rpc IS NULL) AS BIGINT) AS null_rpc,
       CAST(count(*) FILTER (WHERE revenue < 0) AS BIGINT) AS negative_revenue,
       CAST(count(*) FILTER (WHERE receives = 0) AS BIGINT) AS zero_receives,
       CAST(count(*) FILTER (WHERE revenue = 0) AS BIGINT) AS zero_revenue
FROM daily_rpc
GROUP BY date
