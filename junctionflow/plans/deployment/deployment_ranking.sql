WITH peaks AS (
    SELECT sensor_id AS junction, hour, sum(vehicle_count) AS vehicles,
        count(*) AS readings, (sum(avg_speed) * 100)::HUGEINT AS d
    FROM $local_readings
    WHERE local_day >= DATE '2025-03-14'
    GROUP BY sensor_id, hour
    QUALIFY row_number() OVER (PARTITION BY junction ORDER BY vehicles DESC, hour) = 1
), counts AS (
    SELECT junction, sum(alerts)::BIGINT AS alerts
    FROM $daily_alerts
    WHERE local_day >= DATE '2025-03-14'
    GROUP BY junction
), scores AS (
    SELECT *, vehicles * (1 + coalesce(alerts, 0)) * readings * 10000 AS n,
        sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // nullif(2 * abs(d), 0)) AS hundredths,
        sign(d) * ((abs(d) + 5 * readings) // (10 * readings)) AS speed_tenths
    FROM peaks LEFT JOIN counts USING (junction)
)
SELECT junction,
    row_number() OVER (ORDER BY hundredths DESC NULLS FIRST, junction)::INTEGER AS place,
    printf('%02d:00', hour) AS peak_hour, vehicles::BIGINT AS peak_vehicle_count,
    (speed_tenths::INTEGER * 0.1)::DECIMAL(5, 1) AS peak_avg_speed_kmh,
    coalesce(alerts, 0) AS critical_alert_count,
    (hundredths::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2) AS deployment_score,
    CASE WHEN hundredths >= 600 THEN 'DEPLOY POLICE' ELSE 'MONITOR' END AS action
FROM scores
