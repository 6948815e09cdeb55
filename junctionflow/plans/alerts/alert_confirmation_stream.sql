SELECT alerts.id AS alert_id, alerts.sensor_id, event_time, window_start,
    min(computed_at) AS confirmed_at
FROM critical_alerts AS alerts
JOIN congestion_windows AS logged
    ON logged.sensor_id = alerts.sensor_id
    AND window_start = time_bucket(INTERVAL 5 MINUTE, event_time)
WHERE is_congested
GROUP BY ALL
