WITH labelled AS (
    SELECT *,
        row_number() OVER (PARTITION BY sensor_id ORDER BY event_time, id)
        - row_number() OVER (
            PARTITION BY sensor_id, vehicle_count, avg_speed ORDER BY event_time, id) AS run
    FROM sensor_readings
)
SELECT first(id ORDER BY event_time, id) AS first_id, sensor_id, min(event_time) AS run_start,
    max(event_time) AS run_end, count(*) AS readings, vehicle_count, avg_speed
FROM labelled
GROUP BY sensor_id, vehicle_count, avg_speed, run
HAVING count(DISTINCT event_time) >= 10
