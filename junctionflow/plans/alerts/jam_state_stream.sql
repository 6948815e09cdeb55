WITH changes AS (
    SELECT id, sensor_id, event_time, avg_speed,
        CASE WHEN avg_speed < 10 THEN 'jammed' ELSE 'clear' END AS state
    FROM sensor_readings
    WHERE avg_speed < 10 OR avg_speed >= 15
    QUALIFY state <> lag(state, 1, 'clear') OVER (PARTITION BY sensor_id ORDER BY event_time, id)
)
SELECT *, lag(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time, id) AS previous_change
FROM changes
