WITH slots AS (
    SELECT sensor_id, isodow(local_day)::INTEGER AS weekday, hour, count(*) AS readings,
        avg(vehicle_count) AS mean_count, list(avg_speed ORDER BY avg_speed) AS speeds
    FROM $local_readings
    GROUP BY ALL
)
SELECT * EXCLUDE (speeds), speeds[(15 * readings + 99) // 100] AS speed_p15,
    speeds[(50 * readings + 99) // 100] AS speed_p50,
    speeds[(85 * readings + 99) // 100] AS speed_p85
FROM slots
