SELECT district, local_day, hour, count(DISTINCT sensor_id) < 3 AS suppressed,
    CASE WHEN NOT suppressed THEN sum(vehicle_count)::BIGINT END AS vehicles,
    CASE WHEN NOT suppressed THEN avg(avg_speed) END AS mean_speed
FROM $local_readings JOIN junctions USING (sensor_id)
WHERE district IS NOT NULL
GROUP BY district, local_day, hour
