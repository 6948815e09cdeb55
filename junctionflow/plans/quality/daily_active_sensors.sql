WITH active AS (
    SELECT DISTINCT sensor_id, local_day, min(local_day) OVER (PARTITION BY sensor_id) AS first_day
    FROM $local_readings
), dropped AS (
    SELECT sensor_id, local_day + 1 AS local_day FROM active
    EXCEPT
    SELECT sensor_id, local_day FROM active
)
SELECT local_day, count(*) AS active_sensors,
    count(*) FILTER (local_day = first_day) AS new_sensors,
    (SELECT count(*) FROM dropped WHERE dropped.local_day = active.local_day) AS dropped_sensors
FROM active
GROUP BY local_day
