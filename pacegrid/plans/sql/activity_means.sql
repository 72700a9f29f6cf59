-- uses: canonical_readings
SELECT region, activity_type, count(*) AS readings, sum(quantity) / count(*) AS mean_quantity,
       stddev_samp(quantity) AS sd_quantity
FROM canonical_readings WHERE region IS NOT NULL GROUP BY ALL
