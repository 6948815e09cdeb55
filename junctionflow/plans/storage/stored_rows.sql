-- The rows of the three stored tables in one shape.
SELECT *, timezone('Asia/Colombo', event_time)::DATE AS local_day
FROM (
    SELECT 'sensor_readings' AS table_name, id, sensor_id, event_time, vehicle_count, avg_speed
    FROM sensor_readings
    UNION ALL
    SELECT 'congestion_windows', id, sensor_id, window_start, total_vehicle_count, avg_speed_window
    FROM congestion_windows
    UNION ALL
    SELECT 'critical_alerts', id, sensor_id, event_time, vehicle_count, avg_speed
    FROM critical_alerts
)
