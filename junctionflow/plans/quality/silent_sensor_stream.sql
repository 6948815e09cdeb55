SELECT sensor_id, event_time AS silent_from,
    lead(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time) AS resumed_at
FROM (SELECT DISTINCT sensor_id, event_time FROM sensor_readings)
QUALIFY coalesce(resumed_at, TIMESTAMPTZ '2025-03-14 19:00:00+05:30')
    > silent_from + INTERVAL 2 HOUR
