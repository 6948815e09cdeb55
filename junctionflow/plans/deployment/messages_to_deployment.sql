WITH hours AS (
    SELECT sensor_id AS junction, timezone('Asia/Colombo', event_time)::DATE AS local_day,
        hour(timezone('Asia/Colombo', event_time)) AS hour, sum(vehicle_count) AS vehicles,
        count(*) AS readings, (sum(avg_speed) * 100)::HUGEINT AS d,
        count(*) FILTER (speed < 10) AS hour_alerts
    FROM $valid_messages
    GROUP BY ALL
), peaks AS (
    SELECT *, sum(hour_alerts) OVER (PARTITION BY junction, local_day)::BIGINT AS alerts,
        vehicles * (1 + alerts) * readings * 10000 AS n
    FROM hours
    QUALIFY row_number() OVER (PARTITION BY junction, local_day ORDER BY vehicles DESC, hour) = 1
)
SELECT junction, local_day, printf('%02d:00', hour) AS peak_hour,
    vehicles::BIGINT AS peak_vehicle_count, alerts AS critical_alert_count,
    ((sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // nullif(2 * abs(d), 0)))::DECIMAL(28, 0) * 0.01)
        ::DECIMAL(28, 2) AS deployment_score,
    CASE WHEN deployment_score >= 6 THEN 'DEPLOY POLICE' ELSE 'MONITOR' END AS action
FROM peaks
