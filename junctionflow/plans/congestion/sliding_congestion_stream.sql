WITH spread AS (
    SELECT sensor_id, vehicle_count, exact_speed,
        time_bucket(INTERVAL 1 MINUTE, event_time) - to_minutes(unnest(range(5))) AS window_start
    FROM $valid_messages
), ratios AS (
    SELECT sensor_id, window_start, count(*) AS readings, sum(vehicle_count) AS vehicles,
        vehicles * (60 * readings * 1e17::HUGEINT - sum(exact_speed)) AS n,
        9000 * readings * 1e17::HUGEINT AS d
    FROM spread
    GROUP BY sensor_id, window_start
)
SELECT sensor_id, window_start, readings, vehicles::BIGINT AS total_vehicle_count,
    ((sign(n) * ((20000 * abs(n) + d) // (2 * d)))::BIGINT * 0.0001)
        ::DECIMAL(18, 4) AS congestion_index,
    10 * n > 6 * d AS is_congested
FROM ratios
