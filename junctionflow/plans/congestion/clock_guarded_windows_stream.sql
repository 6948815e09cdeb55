WITH messages AS (
    SELECT *, event_time > msg_time + INTERVAL 1 MINUTE AS is_ahead,
        time_bucket(INTERVAL 6 HOUR, timezone('Asia/Colombo', msg_time)) AS batch
    FROM $valid_messages
), fronts AS (
    SELECT batch,
        max(max(event_time) FILTER (NOT is_ahead)) OVER (
            ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM messages
    GROUP BY batch
), ratios AS (
    SELECT sensor_id, window_start, count(*) AS readings,
        count(*) FILTER (is_ahead) AS ahead_readings, sum(vehicle_count) AS vehicles,
        vehicles * (60 * readings * 1e17::HUGEINT - sum(exact_speed)) AS n,
        9000 * readings * 1e17::HUGEINT AS d
    FROM messages JOIN fronts USING (batch)
    WHERE front IS NULL OR window_start + INTERVAL 15 MINUTE > front
    GROUP BY sensor_id, window_start
)
SELECT sensor_id, window_start, readings, ahead_readings, vehicles::BIGINT AS total_vehicle_count,
    ((sign(n) * ((20000 * abs(n) + d) // (2 * d)))::BIGINT * 0.0001)
        ::DECIMAL(18, 4) AS congestion_index,
    10 * n > 6 * d AS is_congested
FROM ratios
