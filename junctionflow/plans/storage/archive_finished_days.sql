SELECT table_name, id,
    timezone('Asia/Colombo', coalesce(event_time, window_start))::DATE AS local_day,
    sensor_id, event_time, processing_time, vehicle_count, avg_speed, ingested_at,
    window_start, window_end, total_vehicle_count, avg_speed_window, congestion_index,
    is_congested, computed_at, alert_type, alerted_at
FROM (
    SELECT 'sensor_readings' AS table_name, * FROM sensor_readings
    UNION ALL BY NAME
    SELECT 'congestion_windows' AS table_name, * FROM congestion_windows
    UNION ALL BY NAME
    SELECT 'critical_alerts' AS table_name, * FROM critical_alerts
)
WHERE local_day < DATE '2025-03-14'
