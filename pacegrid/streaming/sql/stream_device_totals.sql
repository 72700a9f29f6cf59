WITH counted AS (
    FROM device_logs UNPIVOT (quantity FOR activity_type IN (steps, squats, pushups))
    WHERE city_code IS NOT NULL AND log_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device, log_date, activity_type
                               ORDER BY received_at DESC, quantity DESC, city_code DESC) = 1
)
SELECT city_code, log_date, activity_type, count(*) AS devices,
       sum(quantity)::BIGINT AS total_quantity
FROM counted GROUP BY ALL
