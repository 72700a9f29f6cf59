-- uses: regional_device_readings
SELECT region, activity_type, sum(quantity) / count(*) AS mean_quantity
FROM regional_device_readings GROUP BY ALL
