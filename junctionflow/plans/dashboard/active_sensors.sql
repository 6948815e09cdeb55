SELECT DISTINCT sensor_id, regexp_replace(sensor_id, 'J', 'Junction ') AS display_name
FROM $hourly_analytics
