-- uses: canonical_readings, activity_profiles_load
WITH expected(region, activity_type, expected_mean, expected_sd) AS (
    SELECT region, 'steps', daily_steps, steps_stdev FROM activity_profiles_load
    UNION ALL SELECT region, 'squats', daily_squats, squats_stdev FROM activity_profiles_load
    UNION ALL SELECT region, 'pushups', daily_pushups, pushups_stdev FROM activity_profiles_load
)
SELECT region, activity_type, count(*) AS readings, avg(quantity) AS mean_quantity, expected_mean,
       expected_sd, avg(quantity) / nullif(expected_mean, 0) AS measured_ratio,
       avg((abs(quantity - expected_mean) <= 2 * expected_sd)::INT) AS share_in_band
FROM canonical_readings JOIN expected USING (region, activity_type)
GROUP BY region, activity_type, expected_mean, expected_sd
