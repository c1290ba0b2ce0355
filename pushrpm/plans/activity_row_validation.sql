-- Every activity row with the first validation rule it breaks (NULL when clean).
SELECT date, country, platform, advertiser, age, clicks, receives,
       CASE WHEN country IS NULL OR trim(country) = '' OR platform IS NULL OR trim(platform) = ''
                 OR advertiser IS NULL OR trim(advertiser) = '' THEN 'missing_key'
            WHEN lower(trim(platform)) NOT IN ('desktop', 'mobile', 'tablet') THEN 'bad_platform'
            WHEN age < 0 OR age > 3650 THEN 'bad_age'
            WHEN clicks IS NULL OR receives IS NULL THEN 'missing_measure'
            WHEN clicks < 0 OR receives < 0 THEN 'negative_measure'
            WHEN clicks > receives THEN 'clicks_over_receives' END AS reason
FROM user_metrics
