WITH shown AS (
    SELECT * FROM congestion_windows
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id, computed_at ORDER BY window_start DESC, id DESC) = 1
)
SELECT alerts.id AS alert_id, alerts.sensor_id, alerted_at, shown.id AS window_id, window_start,
    congestion_index, is_congested
FROM critical_alerts AS alerts
ASOF LEFT JOIN shown ON shown.sensor_id = alerts.sensor_id AND alerted_at >= computed_at
