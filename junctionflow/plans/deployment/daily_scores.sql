-- The deployment score of every junction and day, rounded in whole-number arithmetic.
WITH peaks AS (
    SELECT sensor_id AS junction, local_day, hour, sum(vehicle_count) AS vehicles,
        count(*) AS readings, (sum(avg_speed) * 100)::HUGEINT AS d
    FROM $local_readings
    GROUP BY sensor_id, local_day, hour
    QUALIFY row_number() OVER (PARTITION BY junction, local_day ORDER BY vehicles DESC, hour) = 1
), ratios AS (
    SELECT *, vehicles * (1 + coalesce(alerts, 0)) * readings * 10000 AS n
    FROM peaks LEFT JOIN $daily_alerts USING (junction, local_day)
)
SELECT junction, local_day, hour AS peak_hour, vehicles::BIGINT AS peak_vehicle_count,
    coalesce(alerts, 0) AS critical_alert_count,
    ((sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // nullif(2 * abs(d), 0)))::DECIMAL(28, 0) * 0.01)
        ::DECIMAL(28, 2) AS deployment_score,
    CASE WHEN deployment_score >= 6 THEN 'DEPLOY POLICE' ELSE 'MONITOR' END AS action
FROM ratios
