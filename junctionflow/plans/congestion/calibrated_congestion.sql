WITH ratios AS (
    SELECT sensor_id, local_day,
        CASE WHEN max_vehicle_count > 0 THEN max_vehicle_count ELSE 150 END::HUGEINT AS capacity,
        CASE WHEN speed_limit > 0 THEN speed_limit ELSE 60 END::HUGEINT * 100 AS top_speed,
        sum(vehicle_count) * (top_speed * count(*) - (sum(avg_speed) * 100)::HUGEINT) AS n,
        capacity * top_speed * count(*) * count(*) AS d
    FROM $local_readings LEFT JOIN junctions USING (sensor_id)
    GROUP BY sensor_id, local_day, window_start, max_vehicle_count, speed_limit
)
SELECT sensor_id, local_day, count(*) AS windows,
    count(*) FILTER (10 * n > 6 * d) AS congested_windows,
    (max(sign(n) * ((20000 * abs(n) + d) // (2 * d)))::BIGINT * 0.0001)
        ::DECIMAL(18, 4) AS peak_index
FROM ratios
GROUP BY ALL
