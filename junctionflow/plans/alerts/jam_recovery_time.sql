WITH flowing AS (
    SELECT sensor_id, event_time AS recovered_at, arg_min(avg_speed, id) AS recovery_speed
    FROM sensor_readings
    WHERE avg_speed >= 15
    GROUP BY ALL
)
SELECT id AS alert_id, alerts.sensor_id, event_time, recovered_at, recovery_speed,
    epoch_us(recovered_at) - epoch_us(event_time) AS recovery_us
FROM critical_alerts AS alerts
ASOF LEFT JOIN flowing ON flowing.sensor_id = alerts.sensor_id AND event_time < recovered_at
