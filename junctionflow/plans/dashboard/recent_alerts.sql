SELECT row_number() OVER (ORDER BY event_time DESC, id DESC)::INTEGER AS place,
    sensor_id, event_time, vehicle_count, avg_speed
FROM critical_alerts
QUALIFY place <= 10
