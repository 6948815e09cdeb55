WITH messages AS (
    SELECT * FROM $valid_messages
), fronts AS (
    SELECT arrival_day,
        max(max(event_time)) OVER (
            ORDER BY arrival_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM messages
    GROUP BY arrival_day
), judged AS (
    SELECT *, front IS NULL OR window_start + INTERVAL 15 MINUTE > front AS in_time
    FROM messages JOIN fronts USING (arrival_day)
)
SELECT sensor_id, window_start, count(*) AS readings, count(*) FILTER (speed < 10) AS alerts,
    count(*) FILTER (in_time) AS counted_readings,
    coalesce(sum(vehicle_count) FILTER (in_time), 0)::BIGINT AS total_vehicle_count
FROM judged
GROUP BY ALL
