WITH days AS (
    SELECT sensor_id, timezone('Asia/Colombo', window_start)::DATE AS local_day,
        sum(total_vehicle_count)::BIGINT AS vehicles
    FROM $current_windows
    GROUP BY ALL
)
SELECT today.sensor_id, today.local_day, today.vehicles,
    max(past.vehicles) FILTER (past.local_day = today.local_day - 7) AS week_before,
    (today.vehicles - week_before) / nullif(week_before, 0) AS growth,
    avg(past.vehicles) FILTER (past.local_day > today.local_day - 7) AS trailing_mean
FROM days AS today
JOIN days AS past ON past.sensor_id = today.sensor_id AND past.local_day <= today.local_day
GROUP BY today.sensor_id, today.local_day, today.vehicles
