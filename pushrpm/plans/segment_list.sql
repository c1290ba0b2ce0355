-- Distinct normalised report segments.
SELECT DISTINCT upper(rtrim(country)) AS country,
       upper(substr(rtrim(platform), 1, 1)) || lower(substr(rtrim(platform), 2)) AS platform
FROM segments
WHERE country IS NOT NULL AND platform IS NOT NULL
