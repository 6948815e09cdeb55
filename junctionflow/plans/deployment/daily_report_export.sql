SELECT sensor_id, hour, sum(vehicle_count)::BIGINT AS total_vehicles,
    avg(avg_speed) AS avg_hourly_speed, printf('%02d:00', scores.peak_hour) AS peak_hour,
    deployment_score, action
FROM $local_readings AS readings
JOIN $daily_scores AS scores ON junction = sensor_id AND scores.local_day = readings.local_day
WHERE readings.local_day = DATE '2025-03-13'
GROUP BY ALL
