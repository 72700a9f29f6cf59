-- uses: explode_readings
WITH peers AS (
    SELECT day, activity_type, min(quantity) AS low, max(quantity) AS high,
           avg(quantity) AS mean, stddev_samp(quantity) AS sd
    FROM explode_readings GROUP BY ALL
)
SELECT doc_id, reading_no, day, activity_type, quantity,
       CASE WHEN low < high THEN round_even((quantity - mean) / sd * 100, 0) / 100 + 0.0 END AS z,
       CASE WHEN low < high THEN (quantity - low) / (high - low) ELSE 0.5 END AS scaled
FROM explode_readings JOIN peers USING (day, activity_type) WHERE quantity IS NOT NULL
