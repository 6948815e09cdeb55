SELECT hour, sensor_id, sum(vehicle_count)::BIGINT AS total_vehicles,
    avg(avg_speed) AS avg_hourly_speed
FROM $local_readings
WHERE local_day >= DATE '2025-03-14'
GROUP BY ALL
