-- uses: canonical_accesses, canonical_readings, canonical_municipalities
WITH figures AS (
    SELECT city_code, day, 'accesses' AS feed, accesses AS figure
    FROM canonical_accesses WHERE accesses IS NOT NULL
    UNION ALL SELECT city_code, day, activity_type, quantity
    FROM canonical_readings WHERE activity_type IN ('steps', 'squats', 'pushups')
), placed AS (
    SELECT unnest(['country', 'municipality', 'province', 'region']) AS area_level,
           unnest(['all', istat::VARCHAR, province, region]) AS area, day, feed, figure
    FROM figures LEFT JOIN canonical_municipalities ON istat = city_code
)
SELECT area_level, area, day, feed, count(*) AS observations, sum(figure) AS total,
       avg(figure) AS mean_value
FROM placed WHERE area IS NOT NULL GROUP BY ALL
