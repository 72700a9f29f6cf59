-- uses: canonical_municipalities
-- Odd steps fit the regions and even steps the size classes.
WITH RECURSIVE panel AS (
    SELECT istat, region, population, count(DISTINCT device) AS devices,
           CASE WHEN population < 2000 THEN 1 WHEN population < 10000 THEN 2
                WHEN population < 50000 THEN 3 ELSE 4 END AS size_class
    FROM canonical_municipalities JOIN device_logs ON city_code = istat
    WHERE population > 0 AND region IS NOT NULL AND steps IS NOT NULL
    GROUP BY istat, region, population
), fitted AS (
    SELECT *, 0 AS step, 1::DOUBLE AS weight FROM panel
    UNION ALL
    SELECT * REPLACE (
        step + 1 AS step, weight * sum(population) OVER w / sum(devices * weight) OVER w AS weight)
    FROM fitted WHERE step < 40
    WINDOW w AS (PARTITION BY if(step % 2 = 0, region, size_class::VARCHAR))
)
SELECT istat, region, size_class, devices, weight FROM fitted WHERE step = 40
