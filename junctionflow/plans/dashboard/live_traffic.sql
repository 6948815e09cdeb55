SELECT sensor_id, event_time, vehicle_count, avg_speed, avg_speed < 15 AS is_slow,
    regexp_replace(sensor_id, 'J', 'Junction ') AS display_name,
    round(avg_speed::DECIMAL(6, 2), 1) || ' km/h' AS speed_text,
    strftime(timezone('Asia/Colombo', event_time), '%H:%M:%S') AS time_text
FROM sensor_readings
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY event_time DESC, id DESC) = 1
