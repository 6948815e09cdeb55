SELECT alerts.id AS alert_id, alerts.sensor_id, alerts.event_time, count(earlier.id) AS readings,
    count(*) FILTER (earlier.avg_speed < 15) AS slow_readings,
    coalesce(sum(earlier.vehicle_count), 0)::BIGINT AS vehicles,
    avg(earlier.avg_speed) AS mean_speed, max(earlier.avg_speed) AS max_speed
FROM critical_alerts AS alerts
LEFT JOIN sensor_readings AS earlier
    ON earlier.sensor_id = alerts.sensor_id
    AND earlier.event_time >= alerts.event_time - INTERVAL 10 MINUTE
    AND earlier.event_time < alerts.event_time
GROUP BY ALL
