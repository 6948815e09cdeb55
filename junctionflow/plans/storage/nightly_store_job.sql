WITH loaded AS (
    SELECT *, timezone('Asia/Colombo', event_time)::DATE AS local_day,
        CASE WHEN stored_at < TIMESTAMPTZ '2025-03-13 23:00:00+05:30'
            THEN DATE '2025-03-13' ELSE DATE '2025-03-14' END AS first_run
    FROM (
        SELECT 'sensor_readings' AS table_name, event_time, processing_time AS stored_at
        FROM sensor_readings
        UNION ALL
        SELECT 'congestion_windows', window_start, computed_at FROM congestion_windows
        UNION ALL
        SELECT 'critical_alerts', event_time, alerted_at FROM critical_alerts
    )
), runs(run_day, cutoff) AS (
    VALUES (DATE '2025-03-13', TIMESTAMPTZ '2025-02-11 23:00:00+05:30'),
        (DATE '2025-03-14', TIMESTAMPTZ '2025-02-12 23:00:00+05:30')
)
SELECT run_day, table_name, local_day, count(*) FILTER (first_run = run_day) AS new_rows,
    count(*) AS exported_rows,
    count(*) FILTER (table_name <> 'sensor_readings' OR event_time >= cutoff) AS stored_rows
FROM runs JOIN loaded ON first_run <= run_day
GROUP BY ALL
