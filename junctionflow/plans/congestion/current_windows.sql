SELECT sensor_id, window_start, * EXCLUDE (sensor_id, window_start),
    count(*) OVER same_window AS versions
FROM congestion_windows
WINDOW same_window AS (PARTITION BY sensor_id, window_start)
QUALIFY id = max(id) OVER same_window
