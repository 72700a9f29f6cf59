-- uses: explode_readings
SELECT istat, avg(quantity::DOUBLE) FILTER (activity_type = 'steps') AS mean_steps,
       avg(quantity::DOUBLE) FILTER (activity_type = 'squats') AS mean_squats,
       avg(quantity::DOUBLE) FILTER (activity_type = 'pushups') AS mean_pushups
FROM municipalities LEFT JOIN explode_readings ON city_code = istat GROUP BY istat
