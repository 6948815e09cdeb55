WITH arrived AS (
    SELECT sensor_id, window_start, event_time, vehicle_count, avg_speed FROM $valid_messages
), together AS (
    SELECT * FROM arrived
    UNION
    SELECT sensor_id, window_start, event_time, vehicle_count, avg_speed
    FROM $local_readings AS readings SEMI JOIN arrived USING (sensor_id, window_start)
), ratios AS (
    SELECT sensor_id, window_start, count(*) AS readings, sum(vehicle_count) AS vehicles,
        (sum(avg_speed) * 100)::HUGEINT AS speeds,
        vehicles * (6000 * readings - speeds) AS n, 900000 * readings AS d
    FROM together
    GROUP BY sensor_id, window_start
)
SELECT sensor_id, window_start, vehicles::BIGINT AS total_vehicle_count,
    ((sign(speeds) * ((2 * abs(speeds) + readings) // (2 * readings)))::INTEGER * 0.01)
        ::DECIMAL(5, 2) AS avg_speed_window,
    ((sign(n) * ((20000 * abs(n) + d) // (2 * d)))::BIGINT * 0.0001)
        ::DECIMAL(18, 4) AS congestion_index,
    10 * n > 6 * d AS is_congested, logged.total_vehicle_count AS previous_total
FROM ratios LEFT JOIN $current_windows AS logged USING (sensor_id, window_start)
