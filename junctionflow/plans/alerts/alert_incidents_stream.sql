WITH marked AS (
    SELECT *,
        CASE WHEN event_time <= lag(event_time) OVER series + INTERVAL 5 MINUTE
            THEN NULL ELSE event_time END AS opening
    FROM critical_alerts
    WINDOW series AS (PARTITION BY sensor_id ORDER BY event_time, id)
), labelled AS (
    SELECT *, max(opening) OVER (PARTITION BY sensor_id ORDER BY event_time, id) AS first_alert
    FROM marked
)
SELECT sensor_id, first_alert, max(event_time) AS last_alert, count(*) AS alerts,
    min(avg_speed) AS min_speed, max(vehicle_count) AS max_count
FROM labelled
GROUP BY ALL
