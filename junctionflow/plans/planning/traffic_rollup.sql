SELECT
    CASE grouping(local_day, district, sensor_id)
        WHEN 0 THEN 'junction' WHEN 1 THEN 'district' WHEN 3 THEN 'day' ELSE 'total'
    END AS level,
    local_day, district, sensor_id, count(*) AS readings, count(DISTINCT sensor_id) AS sensors,
    sum(vehicle_count)::BIGINT AS vehicles, avg(avg_speed) AS mean_speed,
    sum(vehicle_count * avg_speed)::DOUBLE / nullif(sum(vehicle_count), 0) AS weighted_speed
FROM $local_readings LEFT JOIN junctions USING (sensor_id)
GROUP BY ROLLUP (local_day, district, sensor_id)
HAVING count(*) > 0
