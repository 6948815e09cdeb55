-- The five-minute windows of the valid messages, rated in whole-number arithmetic.
WITH totals AS (
    SELECT sensor_id, window_start, count(*) AS readings, count(*) FILTER (speed < 10) AS alerts,
        sum(vehicle_count)::BIGINT AS total_vehicle_count,
        sum(exact_speed) AS speed_units
    FROM $valid_messages
    GROUP BY ALL
), ratios AS (
    SELECT *, readings * 1e17::HUGEINT AS unit,
        total_vehicle_count * (60 * unit - speed_units) AS n, 9000 * unit AS d
    FROM totals
)
SELECT sensor_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end, readings, alerts,
    total_vehicle_count,
    ((sign(speed_units) * ((200 * abs(speed_units) + unit) // (2 * unit)))::INTEGER * 0.01)
        ::DECIMAL(5, 2) AS avg_speed_window,
    ((sign(n) * ((20000 * abs(n) + d) // (2 * d)))::BIGINT * 0.0001)
        ::DECIMAL(18, 4) AS congestion_index,
    n < 0 AS is_negative, 10 * n > 6 * d AS is_congested
FROM ratios
