WITH slots AS (
    SELECT *, unnest(range(24))::INTEGER AS hour
    FROM (SELECT DISTINCT sensor_id, local_day FROM $local_readings)
)
SELECT sensor_id, local_day, hour, count(id) AS readings,
    coalesce(sum(vehicle_count), 0)::BIGINT AS total_vehicles, avg(avg_speed) AS avg_hourly_speed
FROM slots LEFT JOIN $local_readings USING (sensor_id, local_day, hour)
GROUP BY ALL
