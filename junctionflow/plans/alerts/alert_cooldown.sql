WITH RECURSIVE notified AS (
    SELECT sensor_id, min(event_time) AS sent_at FROM critical_alerts GROUP BY sensor_id
    UNION ALL
    SELECT sensor_id, min(event_time)
    FROM notified JOIN critical_alerts USING (sensor_id)
    WHERE event_time >= sent_at + INTERVAL 10 MINUTE
    GROUP BY sensor_id
)
SELECT first(id ORDER BY critical_alerts.event_time, id) AS alert_id, sensor_id,
    sent_at AS event_time, count(*) - 1 AS suppressed
FROM notified JOIN critical_alerts USING (sensor_id)
WHERE critical_alerts.event_time >= sent_at
    AND critical_alerts.event_time < sent_at + INTERVAL 10 MINUTE
GROUP BY sensor_id, sent_at
