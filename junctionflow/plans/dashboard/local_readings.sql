-- The stored readings with their local day and hour, and their five-minute window.
SELECT *,
    timezone('Asia/Colombo', event_time)::DATE AS local_day,
    hour(timezone('Asia/Colombo', event_time))::INTEGER AS hour,
    time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start
FROM sensor_readings
