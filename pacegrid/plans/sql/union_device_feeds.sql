SELECT device, city_code, log_date, activity_type, quantity
FROM device_logs UNPIVOT (quantity FOR activity_type IN (steps, squats, pushups))
