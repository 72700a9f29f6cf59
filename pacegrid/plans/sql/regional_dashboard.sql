-- uses: canonical_readings, canonical_accesses, daily_interest_scores, facility_density, daily_index
WITH means AS (
    SELECT day, region, avg(quantity) FILTER (activity_type = 'steps') AS mean_steps,
           avg(quantity) FILTER (activity_type = 'squats') AS mean_squats,
           avg(quantity) FILTER (activity_type = 'pushups') AS mean_pushups
    FROM canonical_readings WHERE activity_type IN ('steps', 'squats', 'pushups') GROUP BY ALL
), visits AS (
    SELECT day, region, sum(accesses) AS total_accesses
    FROM canonical_accesses WHERE accesses IS NOT NULL GROUP BY ALL
), figures AS (
    FROM means FULL JOIN visits USING (day, region)
    FULL JOIN daily_interest_scores USING (day, region)
)
SELECT f.day, f.region, mean_steps, mean_squats, mean_pushups, facilities, d.ratio,
       f.total_accesses, f.interest, index_value
FROM figures f LEFT JOIN facility_density d ON d.region = f.region
LEFT JOIN daily_index i ON i.day = f.day AND i.region = f.region
WHERE f.region IS NOT NULL
