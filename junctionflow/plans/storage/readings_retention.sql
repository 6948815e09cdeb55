SELECT table_name, local_day, count(*) AS rows_before,
    count(*) FILTER (
        table_name = 'congestion_windows' OR event_time >= TIMESTAMPTZ '2025-02-12 19:00:00+05:30'
    ) AS rows_after
FROM $stored_rows
WHERE table_name <> 'critical_alerts'
GROUP BY ALL
