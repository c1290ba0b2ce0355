-- Every rate row with the first validation rule it breaks (NULL when clean).
SELECT date, country, platform, advertiser, receives, revenue, rpc,
       CASE WHEN country IS NULL OR trim(country) = '' OR platform IS NULL OR trim(platform) = ''
                 OR advertiser IS NULL OR trim(advertiser) = '' THEN 'missing_key'
            WHEN lower(trim(platform)) NOT IN ('desktop', 'mobile', 'tablet') THEN 'bad_platform'
            WHEN receives IS NULL OR revenue IS NULL OR rpc IS NULL THEN 'missing_measure'
            WHEN receives < 0 THEN 'negative_receives'
            WHEN rpc <= 0 THEN 'bad_rate' END AS reason
FROM daily_rpc
