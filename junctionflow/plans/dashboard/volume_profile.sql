SELECT sensor_id, list(coalesce(total_vehicles, 0) ORDER BY hour) AS volumes
FROM (SELECT sensor_id, unnest(range(24)) AS hour FROM $active_sensors)
LEFT JOIN $hourly_analytics USING (sensor_id, hour)
GROUP BY sensor_id
