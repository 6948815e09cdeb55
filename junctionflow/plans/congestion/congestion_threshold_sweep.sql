WITH judged AS (
    SELECT congestion_index,
        EXISTS (
            SELECT 1 FROM critical_alerts AS alerts
            WHERE alerts.sensor_id = logged.sensor_id
                AND event_time >= window_start AND event_time < window_start + INTERVAL 5 MINUTE
        ) AS has_alert
    FROM $current_windows AS logged
)
SELECT threshold, count(*) FILTER (congestion_index > threshold) AS flagged,
    count(*) FILTER (has_alert) AS with_alert,
    count(*) FILTER (has_alert AND congestion_index > threshold) AS hits,
    hits / nullif(flagged, 0) AS hit_precision, hits / nullif(with_alert, 0) AS hit_recall
FROM (SELECT unnest([0.2, 0.4, 0.6, 1.0, 2.0, 4.0, 8.0])::DECIMAL(3, 1) AS threshold)
LEFT JOIN judged ON true
GROUP BY threshold
