SELECT *, round(avg_speed::DECIMAL(6, 2), 1) || ' km/h' AS speed_text,
    strftime(timezone('Asia/Colombo', event_time), '%Y-%m-%d %H:%M:%S') AS time_text
FROM $recent_alerts
