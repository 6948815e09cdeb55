SELECT id, sensor_id, window_start, total_vehicle_count, congestion_index,
    CASE
        WHEN length(sensor_id) > 50 THEN 'sensor_id'
        WHEN total_vehicle_count NOT BETWEEN -2147483648 AND 2147483647 THEN 'total_vehicle_count'
        WHEN abs(congestion_index) >= 10 THEN 'congestion_index'
    END AS violation
FROM congestion_windows
WHERE violation IS NOT NULL
