SELECT min(id) AS id, sensor_id, event_time, vehicle_count, avg_speed,
    arg_min(ingested_at, id) AS ingested_at, count(*) AS copies,
    count(*) OVER (PARTITION BY sensor_id, event_time) > 1 AS conflicting
FROM sensor_readings
GROUP BY sensor_id, event_time, vehicle_count, avg_speed
