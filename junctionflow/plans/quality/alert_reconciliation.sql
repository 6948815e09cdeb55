WITH measured AS (
    SELECT sensor_id, event_time, count(*) FILTER (avg_speed < 10) AS slow,
        count(*) FILTER (avg_speed = 10) AS borderline
    FROM sensor_readings
    GROUP BY ALL
), logged AS (
    SELECT sensor_id, event_time, count(*) AS raised FROM critical_alerts GROUP BY ALL
)
SELECT sensor_id, event_time, coalesce(slow, 0) AS slow_readings,
    coalesce(borderline, 0) AS borderline_readings, coalesce(raised, 0) AS alerts,
    CASE WHEN alerts < slow_readings THEN 'missing_alert' ELSE 'surplus_alert' END AS status
FROM measured FULL JOIN logged USING (sensor_id, event_time)
WHERE alerts NOT BETWEEN slow_readings AND slow_readings + borderline_readings
