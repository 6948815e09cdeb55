WITH judged AS (
    SELECT sensor_id, timezone('Asia/Colombo', ingested_at)::DATE AS local_day,
        vehicle_count NOT BETWEEN 0 AND 150 AS bad_count,
        avg_speed NOT BETWEEN 0 AND 150 AS bad_speed,
        event_time > ingested_at + INTERVAL 1 MINUTE AS is_ahead,
        event_time < ingested_at - INTERVAL 24 HOUR AS is_stale
    FROM sensor_readings
)
SELECT sensor_id, local_day, count(*) AS readings, count(*) FILTER (bad_count) AS bad_counts,
    count(*) FILTER (bad_speed) AS bad_speeds, count(*) FILTER (is_ahead) AS clock_ahead,
    count(*) FILTER (is_stale) AS stale,
    count(*) FILTER (NOT (bad_count OR bad_speed OR is_ahead OR is_stale)) AS clean
FROM judged
GROUP BY ALL
