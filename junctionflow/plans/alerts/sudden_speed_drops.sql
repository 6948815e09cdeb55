WITH kept AS (
    SELECT * FROM sensor_readings QUALIFY id = max(id) OVER (PARTITION BY sensor_id, event_time)
)
SELECT id, sensor_id, event_time, avg_speed, lag(event_time) OVER series AS previous_time,
    lag(avg_speed) OVER series AS previous_speed, avg_speed < 10 AS is_critical
FROM kept
WINDOW series AS (PARTITION BY sensor_id ORDER BY event_time)
QUALIFY event_time <= previous_time + INTERVAL 5 MINUTE AND avg_speed <= previous_speed - 20
