-- Alerts per junction and local day.
SELECT sensor_id AS junction, timezone('Asia/Colombo', event_time)::DATE AS local_day,
    count(*) AS alerts
FROM critical_alerts
GROUP BY ALL
