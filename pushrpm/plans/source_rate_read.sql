-- Every stored row of the revenue feed, values unchanged.
SELECT date, country, platform, advertiser, receives, revenue, rpc
FROM daily_rpc
