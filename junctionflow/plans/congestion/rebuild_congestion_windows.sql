WITH ratios AS (
    SELECT sensor_id, window_start, count(*) AS readings, sum(vehicle_count) AS vehicles,
        (sum(avg_speed) * 100)::HUGEINT AS speeds,
        vehicles * (6000 * readings - speeds) AS n, 900000 * readings AS d
    FROM $local_readings
    GROUP BY sensor_id, window_start
)
SELECT sensor_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end, readings,
    vehicles::BIGINT AS total_vehicle_count,
    ((sign(speeds) * ((2 * abs(speeds) + readings) // (2 * readings)))::INTEGER * 0.01)
        ::DECIMAL(5, 2) AS avg_speed_window,
    ((sign(n) * ((20000 * abs(n) + d) // (2 * d)))::BIGINT * 0.0001)
        ::DECIMAL(18, 4) AS congestion_index,
    10 * n > 6 * d AS is_congested
FROM ratios
