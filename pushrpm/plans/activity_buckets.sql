-- Every activity row with its country bucket and age bucket.
SELECT date, country, platform, advertiser, age, clicks, receives,
       CASE WHEN upper(rtrim(country)) IN ('US', 'GB', 'CA', 'IN') THEN upper(rtrim(country))
            ELSE 'Other' END AS country_bucket,
       CASE WHEN age < 8 THEN '0-7' WHEN age < 22 THEN '8-21' ELSE '22+' END AS age_bucket
FROM user_metrics
