WITH recount AS (
    SELECT sensor_id, window_start, count(*) AS n, sum(vehicle_count)::BIGINT AS recounted_total,
        sum(avg_speed) AS speeds
    FROM $local_readings
    GROUP BY ALL
)
SELECT sensor_id, window_start,
    CASE WHEN id IS NULL THEN 'not_logged' WHEN n IS NULL THEN 'no_readings' ELSE 'different' END
        AS status,
    total_vehicle_count AS logged_total, recounted_total, coalesce(n, 0) AS readings
FROM $current_windows FULL JOIN recount USING (sensor_id, window_start)
WHERE total_vehicle_count IS DISTINCT FROM recounted_total
    OR abs(avg_speed_window * n - speeds) > 0.01 * n
