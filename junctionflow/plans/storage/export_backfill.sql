WITH exports AS (
    SELECT table_name, DATE '2025-02-03' + unnest(range(40))::INTEGER AS local_day
    FROM (VALUES ('sensor_readings'), ('congestion_windows'), ('critical_alerts')) AS t (table_name)
)
SELECT table_name, local_day, table_name || '_' || local_day || '.csv' AS file_name,
    count(id) AS row_count
FROM exports LEFT JOIN $stored_rows USING (table_name, local_day)
GROUP BY ALL
